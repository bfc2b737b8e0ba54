-- Orders that have a total, by month and customer country.
WITH totals AS (
    SELECT order_id, count(*) AS line_count,
           sum(price * quantity) FILTER (WHERE NOT isnan(price)) AS total_price
    FROM (SELECT DISTINCT * FROM line_items)
    JOIN products USING (product_id)
    GROUP BY order_id
),
dated_orders AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                THEN try_cast(order_date AS DATE) END AS order_day
    FROM order_headers
),
stripped AS (
    SELECT * REPLACE (
        regexp_replace(country, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS country
    )
    FROM customers
),
countries AS (
    SELECT customer_id, upper(replace(country, 'ß', 'SS')) AS country
    FROM stripped
    WHERE country <> ''
)
SELECT CASE WHEN order_day IS NULL THEN 'unknown' ELSE left(order_date, 7) END AS order_month,
       coalesce(country, 'UNKNOWN') AS country,
       count(*) AS order_count, sum(total_price) AS revenue, avg(total_price) AS average_total
FROM dated_orders
JOIN totals USING (order_id)
LEFT JOIN countries USING (customer_id)
WHERE total_price IS NOT NULL
GROUP BY 1, 2
