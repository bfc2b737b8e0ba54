-- Every employee with their place by last name.
SELECT *, row_number() OVER (ORDER BY last_name NULLS FIRST, employee_id) - 1 AS row_index
FROM employees
