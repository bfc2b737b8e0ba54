-- Rows whose foreign key is set and points to no parent.
SELECT 'order_headers' AS child_table, 'customer_id' AS child_column,
       order_id AS child_id, customer_id AS missing_id
FROM order_headers ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION
SELECT 'order_headers' AS child_table, 'employee_id' AS child_column,
       order_id AS child_id, employee_id AS missing_id
FROM order_headers ANTI JOIN employees USING (employee_id)
WHERE employee_id IS NOT NULL
UNION
SELECT 'line_items' AS child_table, 'order_id' AS child_column,
       line_item_id AS child_id, order_id AS missing_id
FROM line_items ANTI JOIN order_headers USING (order_id)
WHERE order_id IS NOT NULL
UNION
SELECT 'line_items' AS child_table, 'product_id' AS child_column,
       line_item_id AS child_id, product_id AS missing_id
FROM line_items ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
UNION
SELECT 'magazines' AS child_table, 'publisher_id' AS child_column,
       magazine_id AS child_id, publisher_id AS missing_id
FROM magazines ANTI JOIN publishers USING (publisher_id)
WHERE publisher_id IS NOT NULL
UNION
SELECT 'subscriptions' AS child_table, 'subscriber_id' AS child_column,
       subscription_id AS child_id, subscriber_id AS missing_id
FROM subscriptions ANTI JOIN subscribers USING (subscriber_id)
WHERE subscriber_id IS NOT NULL
UNION
SELECT 'subscriptions' AS child_table, 'magazine_id' AS child_column,
       subscription_id AS child_id, magazine_id AS missing_id
FROM subscriptions ANTI JOIN magazines USING (magazine_id)
WHERE magazine_id IS NOT NULL
