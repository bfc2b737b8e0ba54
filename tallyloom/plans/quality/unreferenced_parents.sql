-- Parents that no row points to.
SELECT 'customers' AS table_name, customer_id AS row_id
FROM customers ANTI JOIN order_headers USING (customer_id)
UNION ALL
SELECT 'employees' AS table_name, employee_id AS row_id
FROM employees ANTI JOIN order_headers USING (employee_id)
UNION ALL
SELECT 'order_headers' AS table_name, order_id AS row_id
FROM order_headers ANTI JOIN line_items USING (order_id)
UNION ALL
SELECT 'products' AS table_name, product_id AS row_id
FROM products ANTI JOIN line_items USING (product_id)
