-- Orders, customers, revenue and median order total of every employee.
WITH totals AS (
    SELECT order_id, count(*) AS line_count,
           sum(price * quantity) FILTER (WHERE NOT isnan(price)) AS total_price
    FROM (SELECT DISTINCT * FROM line_items)
    JOIN products USING (product_id)
    GROUP BY order_id
)
SELECT employee_id, count(order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total_price), 0) AS revenue, median(total_price) AS median_total
FROM employees
LEFT JOIN order_headers USING (employee_id)
LEFT JOIN totals USING (order_id)
GROUP BY employee_id
