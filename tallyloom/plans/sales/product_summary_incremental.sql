-- Each product's running figures after every yearly delivery that has a line of it.
WITH dated_orders AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                THEN try_cast(order_date AS DATE) END AS order_day
    FROM order_headers
),
deliveries AS (
    SELECT CAST(coalesce(year(order_day), 0) AS INTEGER) AS delivery, product_id,
           CASE WHEN NOT isnan(price) THEN price ELSE 0 END AS price,
           count(*) AS new_lines, coalesce(sum(quantity), 0) AS new_units
    FROM (SELECT DISTINCT * FROM line_items)
    JOIN products USING (product_id)
    LEFT JOIN dated_orders USING (order_id)
    GROUP BY 1, 2, 3
)
SELECT delivery, product_id, CAST(sum(new_lines) OVER so_far AS BIGINT) AS line_count,
       CAST(sum(new_units) OVER so_far AS BIGINT) AS units, units * price AS total
FROM deliveries
WINDOW so_far AS (PARTITION BY product_id ORDER BY delivery)
