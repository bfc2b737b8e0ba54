-- Ages and salaries as numbers, with what each raw cell was.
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
SELECT record_id,
       people.age,
       CASE WHEN raw.age IS NULL THEN 'null'
            WHEN raw.age IN ('unknown', 'n/a') THEN 'placeholder'
            WHEN people.age IS NULL THEN 'invalid'
            ELSE 'number' END AS age_status,
       people.salary,
       CASE WHEN raw.salary IS NULL THEN 'null'
            WHEN raw.salary IN ('unknown', 'n/a') THEN 'placeholder'
            WHEN people.salary IS NULL THEN 'invalid'
            ELSE 'number' END AS salary_status
FROM people
JOIN staff_records AS raw USING (record_id)
