-- Each salary converted to each named type, or the reason why not.
WITH asked AS (
    SELECT record_id, salary, unnest(['int', 'float', 'str', 'bool']) AS type_name,
           regexp_replace(salary, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS bare
    FROM staff_records
),
converted AS (
    SELECT *,
           CASE WHEN type_name = 'int' AND regexp_full_match(bare, '[+-]?[0-9]+')
                THEN try_cast(bare AS BIGINT) END AS int_value,
           CASE WHEN type_name = 'float' AND (
                    regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    OR regexp_full_match(bare, '(?i)[+-]?(nan|inf|infinity)')
                ) THEN CAST(bare AS DOUBLE) END AS float_value,
           CASE WHEN type_name = 'str' THEN salary END AS str_value
    FROM asked
)
SELECT record_id, type_name, int_value, float_value, str_value,
       CASE WHEN type_name = 'bool' THEN 'Unsupported conversion type: bool'
            WHEN int_value IS NULL AND float_value IS NULL AND str_value IS NULL
                THEN 'You can''t convert ' || salary || ' into a ' || type_name || '.'
       END AS error
FROM converted
