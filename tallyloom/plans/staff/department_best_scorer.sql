-- The earliest record with the highest score above -1 in each department.
WITH written AS (
    SELECT record_id, name, department,
           unnest(CASE WHEN len(scores) > 0 THEN scores ELSE [NULL] END) AS score
    FROM staff_records
),
stripped AS (
    SELECT * REPLACE (
        regexp_replace(department, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
            AS department,
        regexp_replace(score, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS score
    )
    FROM written
),
numbers AS (
    SELECT record_id, name, upper(replace(department, 'ß', 'SS')) AS department,
           CASE WHEN regexp_full_match(score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(score AS DOUBLE))
                THEN CAST(score AS DOUBLE) END AS score
    FROM stripped
),
best AS (
    SELECT * FROM numbers
    WHERE score > -1
    QUALIFY row_number() OVER (PARTITION BY department ORDER BY score DESC, record_id) = 1
)
SELECT department, record_id, CASE WHEN score IS NULL THEN '' ELSE name END AS best_name,
       score AS best_score
FROM (SELECT DISTINCT department FROM numbers WHERE department IS NOT NULL)
LEFT JOIN best USING (department)
