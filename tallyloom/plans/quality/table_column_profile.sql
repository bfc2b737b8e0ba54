-- Each column's place, type and non-null count, with its table's shape.
WITH priced AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM products
),
counts AS (
    SELECT 'customers' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM customers)
    UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'employees' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM employees)
    UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'products' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM priced)
    UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'order_headers' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM order_headers)
    UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'line_items' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM line_items)
    UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'staff_records' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM staff_records)
    UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
)
SELECT table_name, column_name, CAST(ordinal_position - 1 AS INTEGER) AS column_index,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
            ELSE lower(data_type) END AS data_type,
       non_null, row_count, CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS column_count
FROM counts
JOIN information_schema.columns USING (table_name, column_name)
