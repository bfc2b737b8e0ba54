-- The first three and the last two records.
WITH placed AS (
    SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS row_index,
           name, age, city, salary
    FROM staff_records
)
SELECT 'head' AS side, * FROM placed WHERE row_index < 3
UNION ALL
SELECT 'tail', * FROM placed WHERE row_index >= (SELECT count(*) - 2 FROM staff_records)
