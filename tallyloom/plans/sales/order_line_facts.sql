-- Each distinct line of a known order and product, with names and its amount.
WITH dated_orders AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                THEN try_cast(order_date AS DATE) END AS order_day
    FROM order_headers
)
SELECT line_item_id, order_id, order_day AS order_date, customer_id, customer_name,
       employee_id, last_name AS employee_last_name, product_name, quantity,
       CASE WHEN NOT isnan(price) THEN price * quantity END AS amount
FROM (SELECT DISTINCT * FROM line_items)
JOIN dated_orders USING (order_id)
JOIN products USING (product_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN employees USING (employee_id)
