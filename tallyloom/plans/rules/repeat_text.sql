-- Each distinct line's product id and a comma, once per unit.
SELECT line_item_id,
       CASE WHEN quantity <= 100000 THEN repeat(product_id || ',', greatest(quantity, 0)) END
           AS tally
FROM (SELECT DISTINCT * FROM line_items)
