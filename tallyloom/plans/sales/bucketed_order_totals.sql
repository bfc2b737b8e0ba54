-- Every order with the number and total price of its distinct lines of known products.
SELECT order_id, order_date, customer_id, employee_id,
       count(line_item_id) AS line_count,
       sum(CASE WHEN NOT isnan(price) THEN price * quantity END) AS total_price
FROM order_headers
LEFT JOIN (
    SELECT DISTINCT line_items.*, price FROM line_items JOIN products USING (product_id)
) USING (order_id)
GROUP BY ALL
