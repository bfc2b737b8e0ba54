-- Orders and active customers per month of first order and months since.
WITH dated_orders AS (
    SELECT customer_id, order_date[:7] AS order_month,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                THEN try_cast(order_date AS DATE) END AS order_day
    FROM order_headers
    JOIN customers USING (customer_id)
    WHERE order_day IS NOT NULL
),
cohorts AS (
    SELECT customer_id, min(order_day) AS first_day, min(order_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM dated_orders
    GROUP BY customer_id
)
SELECT cohort_month, CAST(date_diff('month', first_day, order_day) AS INTEGER) AS months_since,
       count(*) AS order_count, count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM dated_orders
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
