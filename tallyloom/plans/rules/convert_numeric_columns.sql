-- Every price and quantity as an int, a float and a str, or the reason why it cannot be one.
WITH numbers AS (
    SELECT 'products.price' AS source_column, product_id AS row_id,
           try_cast(trunc(price) AS BIGINT) AS whole, price AS fraction,
           CASE WHEN isnan(price) THEN 'nan' ELSE CAST(price AS VARCHAR) END AS written
    FROM products
    UNION ALL
    SELECT DISTINCT 'line_items.quantity', line_item_id,
           quantity, CAST(quantity AS DOUBLE), CAST(quantity AS VARCHAR)
    FROM line_items
)
SELECT source_column, row_id, type_name,
       CASE WHEN type_name = 'int' THEN whole END AS int_value,
       CASE WHEN type_name = 'float' THEN fraction END AS float_value,
       CASE WHEN type_name = 'str' THEN written END AS str_value,
       CASE WHEN type_name = 'int' AND whole IS NULL
            THEN 'You can''t convert ' || written || ' into a int.' END AS error
FROM numbers, (VALUES ('int'), ('float'), ('str')) AS types (type_name)
