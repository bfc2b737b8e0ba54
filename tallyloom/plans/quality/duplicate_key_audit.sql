-- Repeats of every id and natural key. The empty grouping set keeps a row for an empty table.
WITH keys AS (
    SELECT 'customers' AS table_name, 'customer_id' AS key_columns,
           customer_id IS NOT NULL AS whole,
           CASE WHEN grouping(customer_id) = 0 THEN count(*) ELSE 0 END AS copies
    FROM customers GROUP BY GROUPING SETS ((customer_id), ())
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_name' AS key_columns,
           customer_name IS NOT NULL AS whole,
           CASE WHEN grouping(customer_name) = 0 THEN count(*) ELSE 0 END AS copies
    FROM customers GROUP BY GROUPING SETS ((customer_name), ())
    UNION ALL
    SELECT 'employees' AS table_name, 'employee_id' AS key_columns,
           employee_id IS NOT NULL AS whole,
           CASE WHEN grouping(employee_id) = 0 THEN count(*) ELSE 0 END AS copies
    FROM employees GROUP BY GROUPING SETS ((employee_id), ())
    UNION ALL
    SELECT 'employees' AS table_name, 'first_name,last_name' AS key_columns,
           first_name IS NOT NULL AND last_name IS NOT NULL AS whole,
           CASE WHEN grouping(first_name) = 0 THEN count(*) ELSE 0 END AS copies
    FROM employees GROUP BY GROUPING SETS ((first_name, last_name), ())
    UNION ALL
    SELECT 'products' AS table_name, 'product_id' AS key_columns,
           product_id IS NOT NULL AS whole,
           CASE WHEN grouping(product_id) = 0 THEN count(*) ELSE 0 END AS copies
    FROM products GROUP BY GROUPING SETS ((product_id), ())
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_id' AS key_columns,
           order_id IS NOT NULL AS whole,
           CASE WHEN grouping(order_id) = 0 THEN count(*) ELSE 0 END AS copies
    FROM order_headers GROUP BY GROUPING SETS ((order_id), ())
    UNION ALL
    SELECT 'line_items' AS table_name, 'line_item_id' AS key_columns,
           line_item_id IS NOT NULL AS whole,
           CASE WHEN grouping(line_item_id) = 0 THEN count(*) ELSE 0 END AS copies
    FROM line_items GROUP BY GROUPING SETS ((line_item_id), ())
    UNION ALL
    SELECT 'publishers' AS table_name, 'publisher_id' AS key_columns,
           publisher_id IS NOT NULL AS whole,
           CASE WHEN grouping(publisher_id) = 0 THEN count(*) ELSE 0 END AS copies
    FROM publishers GROUP BY GROUPING SETS ((publisher_id), ())
    UNION ALL
    SELECT 'publishers' AS table_name, 'name' AS key_columns,
           name IS NOT NULL AS whole,
           CASE WHEN grouping(name) = 0 THEN count(*) ELSE 0 END AS copies
    FROM publishers GROUP BY GROUPING SETS ((name), ())
    UNION ALL
    SELECT 'magazines' AS table_name, 'magazine_id' AS key_columns,
           magazine_id IS NOT NULL AS whole,
           CASE WHEN grouping(magazine_id) = 0 THEN count(*) ELSE 0 END AS copies
    FROM magazines GROUP BY GROUPING SETS ((magazine_id), ())
    UNION ALL
    SELECT 'magazines' AS table_name, 'name' AS key_columns,
           name IS NOT NULL AS whole,
           CASE WHEN grouping(name) = 0 THEN count(*) ELSE 0 END AS copies
    FROM magazines GROUP BY GROUPING SETS ((name), ())
    UNION ALL
    SELECT 'subscribers' AS table_name, 'subscriber_id' AS key_columns,
           subscriber_id IS NOT NULL AS whole,
           CASE WHEN grouping(subscriber_id) = 0 THEN count(*) ELSE 0 END AS copies
    FROM subscribers GROUP BY GROUPING SETS ((subscriber_id), ())
    UNION ALL
    SELECT 'subscribers' AS table_name, 'name,address' AS key_columns,
           name IS NOT NULL AND address IS NOT NULL AS whole,
           CASE WHEN grouping(name) = 0 THEN count(*) ELSE 0 END AS copies
    FROM subscribers GROUP BY GROUPING SETS ((name, address), ())
    UNION ALL
    SELECT 'subscriptions' AS table_name, 'subscription_id' AS key_columns,
           subscription_id IS NOT NULL AS whole,
           CASE WHEN grouping(subscription_id) = 0 THEN count(*) ELSE 0 END AS copies
    FROM subscriptions GROUP BY GROUPING SETS ((subscription_id), ())
    UNION ALL
    SELECT 'subscriptions' AS table_name, 'subscriber_id,magazine_id' AS key_columns,
           subscriber_id IS NOT NULL AND magazine_id IS NOT NULL AS whole,
           CASE WHEN grouping(subscriber_id) = 0 THEN count(*) ELSE 0 END AS copies
    FROM subscriptions GROUP BY GROUPING SETS ((subscriber_id, magazine_id), ())
)
SELECT table_name, key_columns,
       CAST(sum(copies) FILTER (WHERE NOT whole) AS BIGINT) AS null_key_rows,
       count(*) FILTER (WHERE whole) AS distinct_keys,
       count(*) FILTER (WHERE whole AND copies > 1) AS repeated_keys,
       CAST(coalesce(sum(copies - 1) FILTER (WHERE whole), 0) AS BIGINT) AS surplus_rows,
       coalesce(max(copies) FILTER (WHERE whole), 0) AS max_copies
FROM keys
GROUP BY table_name, key_columns
