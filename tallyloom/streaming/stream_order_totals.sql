-- The totals of known orders once every line has arrived.
WITH totals AS (
    SELECT order_id, count(*) AS line_count,
           sum(price * quantity) FILTER (WHERE NOT isnan(price)) AS total_price
    FROM (SELECT DISTINCT * FROM line_items)
    JOIN products USING (product_id)
    GROUP BY order_id
)
SELECT * FROM totals SEMI JOIN order_headers USING (order_id)
