-- Records per department and grade.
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
means AS (
    SELECT record_id, department,
           CASE WHEN count(score) = count(*) THEN avg(score ORDER BY score) END AS mean_score
    FROM numbers
    GROUP BY record_id, department
),
graded AS (
    SELECT *,
           CASE WHEN mean_score >= 90 THEN 'A' WHEN mean_score >= 80 THEN 'B'
                WHEN mean_score >= 70 THEN 'C' WHEN mean_score >= 60 THEN 'D'
                WHEN mean_score < 60 THEN 'F' ELSE 'Invalid data was provided.' END AS grade
    FROM means
)
SELECT department, grade, count(*) AS headcount
FROM graded
WHERE department IS NOT NULL
GROUP BY department, grade
