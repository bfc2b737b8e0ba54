-- Mean order total of every customer.
WITH totals AS (
    SELECT order_id, count(*) AS line_count,
           sum(price * quantity) FILTER (WHERE NOT isnan(price)) AS total_price
    FROM (SELECT DISTINCT * FROM line_items)
    JOIN products USING (product_id)
    GROUP BY order_id
)
SELECT customer_id, customer_name, avg(total_price) AS average_total_price
FROM customers
LEFT JOIN order_headers USING (customer_id)
LEFT JOIN totals USING (order_id)
GROUP BY customer_id, customer_name
