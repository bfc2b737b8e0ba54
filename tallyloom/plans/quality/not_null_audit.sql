-- Rows that lack each required value.
SELECT 'customers' AS table_name, 'customer_name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_name IS NULL) AS null_rows,
       min(customer_id) FILTER (WHERE customer_name IS NULL) AS first_bad_id
FROM customers
UNION ALL
SELECT 'employees' AS table_name, 'first_name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE first_name IS NULL) AS null_rows,
       min(employee_id) FILTER (WHERE first_name IS NULL) AS first_bad_id
FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'last_name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE last_name IS NULL) AS null_rows,
       min(employee_id) FILTER (WHERE last_name IS NULL) AS first_bad_id
FROM employees
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE product_name IS NULL) AS null_rows,
       min(product_id) FILTER (WHERE product_name IS NULL) AS first_bad_id
FROM products
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE isnan(price) IS NOT FALSE) AS null_rows,
       min(product_id) FILTER (WHERE isnan(price) IS NOT FALSE) AS first_bad_id
FROM products
UNION ALL
SELECT 'line_items' AS table_name, 'quantity' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE quantity IS NULL) AS null_rows,
       min(line_item_id) FILTER (WHERE quantity IS NULL) AS first_bad_id
FROM line_items
UNION ALL
SELECT 'publishers' AS table_name, 'name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE name IS NULL) AS null_rows,
       min(publisher_id) FILTER (WHERE name IS NULL) AS first_bad_id
FROM publishers
UNION ALL
SELECT 'magazines' AS table_name, 'name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE name IS NULL) AS null_rows,
       min(magazine_id) FILTER (WHERE name IS NULL) AS first_bad_id
FROM magazines
UNION ALL
SELECT 'subscribers' AS table_name, 'name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE name IS NULL) AS null_rows,
       min(subscriber_id) FILTER (WHERE name IS NULL) AS first_bad_id
FROM subscribers
UNION ALL
SELECT 'subscribers' AS table_name, 'address' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE address IS NULL) AS null_rows,
       min(subscriber_id) FILTER (WHERE address IS NULL) AS first_bad_id
FROM subscribers
UNION ALL
SELECT 'subscriptions' AS table_name, 'expiration_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE expiration_date IS NULL) AS null_rows,
       min(subscription_id) FILTER (WHERE expiration_date IS NULL) AS first_bad_id
FROM subscriptions
