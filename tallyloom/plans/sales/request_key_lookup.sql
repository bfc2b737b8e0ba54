-- The customers and employees that the names in each order request match.
WITH matches AS (
    SELECT request_id,
           min(customer_id) AS customer_id, count(DISTINCT customer_id) AS customer_matches,
           min(employee_id) AS employee_id, count(DISTINCT employee_id) AS employee_matches
    FROM intake_requests AS r
    LEFT JOIN customers AS c ON c.customer_name = r.name
    LEFT JOIN employees USING (first_name, last_name)
    WHERE kind = 'order'
    GROUP BY request_id
)
SELECT *,
       CASE WHEN customer_matches = 0 OR employee_matches = 0 THEN 'unresolved'
            WHEN customer_matches > 1 OR employee_matches > 1 THEN 'ambiguous'
            ELSE 'resolved' END AS status
FROM matches
