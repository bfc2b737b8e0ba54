-- Employees with more than five orders once the resolved order requests count too.
WITH resolved AS (
    SELECT request_id, min(customer_id) AS customer_id, min(employee_id) AS employee_id
    FROM intake_requests AS r
    JOIN customers AS c ON c.customer_name = r.name
    JOIN employees USING (first_name, last_name)
    WHERE kind = 'order'
    GROUP BY request_id
),
handled AS (
    SELECT employee_id, NULL AS request_id FROM order_headers
    UNION ALL
    SELECT employee_id, request_id FROM resolved
)
SELECT employee_id, first_name, last_name, count(request_id) AS new_orders, count(*) AS order_count
FROM employees
JOIN handled USING (employee_id)
GROUP BY employee_id, first_name, last_name
HAVING count(*) > 5
