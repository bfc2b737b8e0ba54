-- Customers' contacts, subscribers and staff as one numbered list.
WITH stacked AS (
    SELECT 0 AS part, 'customers' AS source_table, customer_id AS source_id,
           contact AS name, city, phone
    FROM customers
    UNION ALL BY NAME
    SELECT 1 AS part, 'subscribers' AS source_table, subscriber_id AS source_id, name, address
    FROM subscribers
    UNION ALL BY NAME
    SELECT 2 AS part, 'staff_records' AS source_table, record_id AS source_id, name, city
    FROM staff_records
)
SELECT row_number() OVER (ORDER BY part, source_id) - 1 AS row_index,
       source_table, source_id, name, address, city, phone
FROM stacked
