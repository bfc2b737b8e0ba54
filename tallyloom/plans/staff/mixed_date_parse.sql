-- Hire dates with the layout in which they were written.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(hire_date, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS hire_date
    )
    FROM staff_records
),
laid_out AS (
    SELECT *,
           CASE WHEN regexp_full_match(hire_date, '\d{4}/\d\d?/\d\d?') THEN 'ymd_slash'
                WHEN regexp_full_match(hire_date, '\d{4}-\d\d?-\d\d?') THEN 'ymd_dash'
                WHEN regexp_full_match(hire_date, '\d\d?/\d\d?/\d{4}') THEN 'mdy_slash'
           END AS written_as
    FROM stripped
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
SELECT record_id, hired AS hire_date,
       CASE WHEN coalesce(dated.hire_date, '') = '' THEN 'missing'
            WHEN hired IS NULL THEN 'invalid'
            ELSE written_as END AS layout
FROM dated
