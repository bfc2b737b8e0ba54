-- The distinct lines that fail a check.
WITH checked AS (
    SELECT DISTINCT line_item_id,
           order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers)
               AS unknown_order,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
               AS unknown_product,
           quantity IS NULL AS missing_quantity
    FROM line_items
)
SELECT * FROM checked WHERE unknown_order OR unknown_product OR missing_quantity
