-- The staff, a year older and as CSV returns them, then the people of the good rosters.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(age, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS age,
        regexp_replace(salary, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS salary
    )
    FROM staff_records
),
people AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(age, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(age AS DOUBLE))
             THEN CAST(age AS DOUBLE) END AS age,
        CASE WHEN regexp_full_match(salary, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(salary AS DOUBLE))
             THEN CAST(salary AS DOUBLE) END AS salary
    )
    FROM stripped
),
parsed AS MATERIALIZED (
    SELECT file_id, CAST(content AS JSON) AS body
    FROM inbound_files
    -- The JSON reader also takes NaN and trailing commas, so those are looked for outside strings.
    WHERE feed = 'roster' AND json_valid(content) AND NOT regexp_matches(
        regexp_replace(content, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
    )
),
arrays AS (
    SELECT file_id, body -> '$.Name[*]' AS names, body -> '$.Age[*]' AS ages,
           body -> '$.City[*]' AS cities, body -> '$.Salary[*]' AS salaries
    FROM parsed
    WHERE json_type(body, '$.Name') = 'ARRAY' AND json_type(body, '$.Age') = 'ARRAY'
      AND json_type(body, '$.City') = 'ARRAY' AND json_type(body, '$.Salary') = 'ARRAY'
),
roster_rows AS (
    SELECT file_id, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS row_index,
           unnest(names) ->> '$' AS name, CAST(unnest(ages) AS DOUBLE) AS age,
           unnest(cities) ->> '$' AS city, CAST(unnest(salaries) AS DOUBLE) AS salary
    FROM arrays
    WHERE len(ages) = len(names) AND len(cities) = len(names) AND len(salaries) = len(names)
      AND list_has_all(['NULL', 'VARCHAR'], [json_type(text) FOR text IN names || cities])
      AND list_has_all(
          ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
          [json_type(number) FOR number IN ages || salaries]
      )
),
combined AS (
    SELECT 0 AS part, record_id AS source_id, 0 AS place,
           nullif(name, '') AS name, age + 1 AS age, nullif(city, '') AS city, salary
    FROM people
    UNION ALL
    SELECT 1, * FROM roster_rows
)
SELECT row_number() OVER (ORDER BY part, source_id, place) - 1 AS row_index, name, age, city, salary
FROM combined
