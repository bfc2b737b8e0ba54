-- The five cheapest products that have a price.
SELECT *, CAST(row_number() OVER (ORDER BY price, product_id) AS INTEGER) AS price_rank
FROM products
WHERE NOT isnan(price)
QUALIFY price_rank <= 5
