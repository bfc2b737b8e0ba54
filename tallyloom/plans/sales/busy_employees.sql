-- Employees with more than five orders.
SELECT employee_id, first_name, last_name, count(*) AS order_count
FROM employees
JOIN order_headers USING (employee_id)
GROUP BY employee_id, first_name, last_name
HAVING count(*) > 5
