-- The first of each set of equal raw records, typed, filled and normalised.
WITH kept AS (
    SELECT min(record_id) AS record_id, name, age, salary, hire_date, department
    FROM staff_records
    GROUP BY ALL
),
stripped AS (
    SELECT * REPLACE (
        regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS name,
        regexp_replace(department, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
            AS department,
        regexp_replace(age, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS age,
        regexp_replace(salary, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS salary
    )
    FROM kept
),
people AS (
    SELECT * REPLACE (
        upper(replace(name, 'ß', 'SS')) AS name,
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
bare_dates AS (
    SELECT * REPLACE (
        regexp_replace(hire_date, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS hire_date
    )
    FROM people
),
laid_out AS (
    SELECT *,
           CASE WHEN regexp_full_match(hire_date, '\d{4}/\d\d?/\d\d?') THEN 'ymd_slash'
                WHEN regexp_full_match(hire_date, '\d{4}-\d\d?-\d\d?') THEN 'ymd_dash'
                WHEN regexp_full_match(hire_date, '\d\d?/\d\d?/\d{4}') THEN 'mdy_slash'
           END AS written_as
    FROM bare_dates
),
dated AS (
    SELECT *,
           CASE WHEN written_as IS NOT NULL AND NOT contains(hire_date, '0000')
                THEN CAST(CASE written_as
                    WHEN 'mdy_slash' THEN try_strptime(hire_date, '%m/%d/%Y')
                    ELSE try_strptime(hire_date, ['%Y/%m/%d', '%Y-%m-%d']) END AS DATE)
           END AS hired
    FROM laid_out
)
SELECT record_id, name, coalesce(age, avg(age) OVER ()) AS age,
       coalesce(salary, median(salary) OVER ()) AS salary, hired AS hire_date, department
FROM dated
