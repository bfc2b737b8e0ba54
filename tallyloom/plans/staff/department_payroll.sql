-- Headcount and pay per department, a missing salary counting as the overall median.
WITH counted AS (
    SELECT DISTINCT name, age, salary, hire_date, department FROM staff_records
),
stripped AS (
    SELECT * REPLACE (
        regexp_replace(department, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
            AS department,
        regexp_replace(salary, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS salary
    )
    FROM counted
),
people AS (
    SELECT * REPLACE (
        upper(replace(department, 'ß', 'SS')) AS department,
        CASE WHEN regexp_full_match(salary, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(salary AS DOUBLE))
             THEN CAST(salary AS DOUBLE) END AS salary
    )
    FROM stripped
),
filled AS (
    SELECT *, coalesce(salary, median(salary) OVER ()) AS pay FROM people
)
SELECT department, count(*) AS headcount, count(*) - count(salary) AS missing_salaries,
       coalesce(sum(pay), 0) AS salary_total, median(pay) AS salary_median
FROM filled
WHERE department IS NOT NULL
GROUP BY department
