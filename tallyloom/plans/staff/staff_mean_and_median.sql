-- Mean and median of the ages and of the salaries that are numbers.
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
)
SELECT 'age' AS column_name, count(age) AS value_count,
       count(*) - count(age) AS missing_count,
       avg(age) AS mean_value, median(age) AS median_value
FROM people
UNION ALL
SELECT 'salary' AS column_name, count(salary) AS value_count,
       count(*) - count(salary) AS missing_count,
       avg(salary) AS mean_value, median(salary) AS median_value
FROM people
