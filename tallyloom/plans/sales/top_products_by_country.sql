-- The five products with the most units in each customer country.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(country, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS country
    )
    FROM customers
),
countries AS (
    SELECT customer_id, upper(replace(country, 'ß', 'SS')) AS country
    FROM stripped
    WHERE country <> ''
),
sold AS (
    SELECT country, product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units
    FROM (SELECT DISTINCT * FROM line_items WHERE quantity IS NOT NULL)
    JOIN products USING (product_id)
    JOIN order_headers USING (order_id)
    JOIN countries USING (customer_id)
    GROUP BY ALL
)
SELECT country, CAST(row_number() OVER by_units AS INTEGER) AS sales_rank,
       product_id, product_name, units
FROM sold
WINDOW by_units AS (PARTITION BY country ORDER BY units DESC, product_id)
QUALIFY sales_rank <= 5
