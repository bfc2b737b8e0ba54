-- Each product's five most frequent companions in an order, with confidence and lift.
WITH held AS (
    SELECT DISTINCT order_id, product_id
    FROM line_items
    JOIN order_headers USING (order_id)
    JOIN products USING (product_id)
),
holders AS (
    SELECT product_id, count(*) AS orders FROM held GROUP BY product_id
),
pairs AS (
    SELECT one.product_id, other.product_id AS companion_id, count(*) AS shared_orders
    FROM held AS one
    JOIN held AS other ON one.order_id = other.order_id AND one.product_id <> other.product_id
    GROUP BY ALL
)
SELECT pairs.product_id,
       CAST(row_number() OVER by_frequency AS INTEGER) AS companion_rank,
       companion_id, shared_orders,
       shared_orders / own.orders AS confidence,
       confidence / (theirs.orders / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM pairs
JOIN holders AS own ON own.product_id = pairs.product_id
JOIN holders AS theirs ON theirs.product_id = companion_id
WINDOW by_frequency AS (PARTITION BY pairs.product_id ORDER BY shared_orders DESC, companion_id)
QUALIFY companion_rank <= 5
