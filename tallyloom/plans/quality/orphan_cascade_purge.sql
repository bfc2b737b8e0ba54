-- The orders and lines that have to go, each for its first reason.
WITH classified_orders AS (
    SELECT order_id,
           CASE WHEN customer_id IS NOT NULL
                 AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
                WHEN employee_id IS NOT NULL
                 AND employee_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_employee'
           END AS reason
    FROM order_headers
),
classified_lines AS (
    SELECT DISTINCT line_item_id,
           CASE WHEN order_id IS NOT NULL
                 AND order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
                WHEN order_id IN (SELECT order_id FROM classified_orders WHERE reason IS NOT NULL)
                    THEN 'removed_order'
                WHEN product_id IS NOT NULL
                 AND product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
           END AS reason
    FROM line_items
)
SELECT 'order_headers' AS table_name, order_id AS row_id, reason
FROM classified_orders
WHERE reason IS NOT NULL
UNION ALL
SELECT 'line_items', line_item_id, reason FROM classified_lines WHERE reason IS NOT NULL
