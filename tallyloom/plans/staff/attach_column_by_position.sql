-- Employees and raw salaries side by side, paired by position.
WITH placed_rows AS (
    SELECT row_number() OVER (ORDER BY employee_id) - 1 AS row_index, * FROM employees
),
placed_values AS (
    SELECT row_number() OVER (ORDER BY record_id) - 1 AS row_index, * FROM staff_records
)
SELECT row_index, employee_id, last_name, salary,
       CASE WHEN record_id IS NULL THEN 'no_value'
            WHEN employee_id IS NULL THEN 'no_row'
            ELSE 'paired' END AS status
FROM placed_rows
FULL JOIN placed_values USING (row_index)
