-- Distinct sales lines by why they do or do not reach an order total.
SELECT CASE WHEN l.order_id IS NULL THEN 'null_order'
            WHEN o.order_id IS NULL THEN 'unknown_order'
            WHEN l.product_id IS NULL THEN 'null_product'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN isnan(price) IS NOT FALSE THEN 'no_price'
            WHEN quantity IS NULL THEN 'no_quantity'
            ELSE 'counted' END AS outcome,
       count(*) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(price * quantity) FILTER (WHERE NOT isnan(price)), 0) AS amount
FROM (SELECT DISTINCT * FROM line_items) AS l
LEFT JOIN order_headers AS o ON o.order_id = l.order_id
LEFT JOIN products AS p ON p.product_id = l.product_id
GROUP BY outcome
