-- The lines that intake adds: ten units of each of the five cheapest products per resolved
-- request.
WITH resolved AS (
    SELECT request_id, min(customer_id) AS customer_id, min(employee_id) AS employee_id
    FROM intake_requests AS r
    JOIN customers AS c ON c.customer_name = r.name
    JOIN employees USING (first_name, last_name)
    WHERE kind = 'order'
    GROUP BY request_id
),
offer AS (
    SELECT * FROM products WHERE NOT isnan(price) ORDER BY price, product_id LIMIT 5
)
SELECT (SELECT coalesce(max(line_item_id), 0) FROM line_items)
           + row_number() OVER (ORDER BY request_id, price, product_id) AS line_item_id,
       (SELECT coalesce(max(order_id), 0) FROM order_headers)
           + dense_rank() OVER (ORDER BY request_id) AS order_id,
       request_id, customer_id, employee_id, product_id, product_name,
       CAST(10 AS BIGINT) AS quantity
FROM resolved, offer
