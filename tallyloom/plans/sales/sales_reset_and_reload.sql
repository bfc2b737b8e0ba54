-- Distinct rows of each sales table with and without their required values.
WITH checked AS (
    SELECT 'customers' AS table_name, customer_id AS id,
           customer_name IS NOT NULL AS complete
    FROM customers
    UNION
    SELECT 'employees' AS table_name, employee_id AS id,
           first_name IS NOT NULL AND last_name IS NOT NULL AS complete
    FROM employees
    UNION
    SELECT 'products' AS table_name, product_id AS id,
           product_name IS NOT NULL AND isnan(price) IS FALSE AS complete
    FROM products
    UNION
    SELECT 'order_headers' AS table_name, order_id AS id,
           true AS complete
    FROM order_headers
    UNION
    SELECT 'line_items' AS table_name, line_item_id AS id,
           quantity IS NOT NULL AS complete
    FROM line_items
),
targets AS (
    SELECT unnest(['customers', 'employees', 'products', 'order_headers', 'line_items'])
               AS table_name
)
SELECT table_name, count(id) FILTER (WHERE complete) AS rows_stored,
       count(id) FILTER (WHERE NOT complete) AS rows_rejected,
       max(id) FILTER (WHERE complete) AS max_id
FROM targets
LEFT JOIN checked USING (table_name)
GROUP BY table_name
