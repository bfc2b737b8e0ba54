-- One row per employee and field, nulls included.
SELECT employee_id, field_name, field_value
FROM employees
UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (first_name, last_name, phone))
