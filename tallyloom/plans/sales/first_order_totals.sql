-- Totals of the five orders with the smallest ids among those with a line of a known product.
WITH totals AS (
    SELECT order_id, count(*) AS line_count,
           sum(price * quantity) FILTER (WHERE NOT isnan(price)) AS total_price
    FROM (SELECT DISTINCT * FROM line_items)
    JOIN products USING (product_id)
    GROUP BY order_id
)
SELECT order_id, total_price
FROM totals
JOIN order_headers USING (order_id)
ORDER BY order_id
LIMIT 5
