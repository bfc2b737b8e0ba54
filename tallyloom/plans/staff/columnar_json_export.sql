-- Employees in id order as parallel arrays of a thousand rows each.
WITH batched AS (
    SELECT (row_number() OVER (ORDER BY employee_id) - 1) // 1000 AS batch_no, * FROM employees
)
SELECT batch_no,
       list(employee_id ORDER BY employee_id) AS employee_id,
       list(first_name ORDER BY employee_id) AS first_name,
       list(last_name ORDER BY employee_id) AS last_name,
       list(phone ORDER BY employee_id) AS phone
FROM batched
GROUP BY batch_no
