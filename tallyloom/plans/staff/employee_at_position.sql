-- The first, third, middle and last employee in each of two orderings.
WITH placed AS (
    SELECT 'original' AS ordering, row_number() OVER (ORDER BY employee_id) - 1 AS place, *
    FROM employees
    UNION ALL
    SELECT 'last_name', row_number() OVER (ORDER BY last_name NULLS FIRST, employee_id) - 1, *
    FROM employees
),
wanted AS (
    SELECT DISTINCT unnest([0, 2, n // 2, -1]) AS row_position, n
    FROM (SELECT count(*) AS n FROM employees)
)
SELECT ordering, row_position, employee_id, first_name
FROM placed
JOIN wanted ON place = CASE WHEN row_position < 0 THEN n + row_position ELSE row_position END
