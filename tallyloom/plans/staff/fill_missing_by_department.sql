-- Ages and salaries, filled from each person's department or else from the whole table.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(department, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
            AS department,
        regexp_replace(age, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS age,
        regexp_replace(salary, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS salary
    )
    FROM staff_records
),
people AS (
    SELECT * REPLACE (
        upper(replace(department, 'ß', 'SS')) AS department,
        CASE WHEN regexp_full_match(age, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(age AS DOUBLE))
             THEN CAST(age AS DOUBLE) END AS age,
        CASE WHEN regexp_full_match(salary, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(salary AS DOUBLE))
             THEN CAST(salary AS DOUBLE) END AS salary
    )
    FROM stripped
),
departments AS (
    SELECT department, avg(age) AS mean_age, median(salary) AS median_salary
    FROM people
    GROUP BY department
)
SELECT record_id, department,
       coalesce(people.age, mean_age, avg(people.age) OVER ()) AS age,
       coalesce(people.salary, median_salary, median(people.salary) OVER ()) AS salary,
       people.age IS NULL AS age_missing, people.salary IS NULL AS salary_missing
FROM people
LEFT JOIN departments USING (department)
