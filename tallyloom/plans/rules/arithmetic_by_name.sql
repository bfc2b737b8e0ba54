-- Each named operation on each record's salary and age.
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
asked AS (
    SELECT record_id, salary AS a, age AS b,
           unnest([
               'add', 'subtract', 'multiply', 'divide', 'modulo', 'int_divide', 'power', 'root'
           ]) AS operation
    FROM people
),
computed AS (
    SELECT record_id, operation, nullif(b, 0) AS divisor,
           CASE WHEN sign(a % divisor) * sign(b) < 0 THEN a % divisor + b ELSE a % divisor END
               AS remainder,
           CASE operation
               WHEN 'add' THEN a + b
               WHEN 'subtract' THEN a - b
               WHEN 'multiply' THEN a * b
               WHEN 'divide' THEN a / divisor
               WHEN 'modulo' THEN remainder
               WHEN 'int_divide' THEN round((a - remainder) / divisor)
               WHEN 'power' THEN try(pow(a, b))
           END AS value,
           CASE WHEN operation = 'root' THEN 'Unknown operation'
                WHEN a IS NULL OR b IS NULL THEN 'You can''t ' || operation || ' those values!'
                WHEN (operation IN ('divide', 'modulo', 'int_divide') AND b = 0)
                  OR (operation = 'power' AND a = 0 AND b < 0) THEN 'You can''t divide by 0!'
           END AS error
    FROM asked
)
SELECT record_id, operation, CASE WHEN isfinite(value) THEN value END AS result, error
FROM computed
