-- Distinct requests per hour and kind once all have arrived.
SELECT CAST(date_trunc('hour', requested_at) AS TIMESTAMP) AS hour_start,
       coalesce(kind, 'unknown') AS kind, count(DISTINCT request_id) AS request_count
FROM intake_requests
WHERE requested_at IS NOT NULL
GROUP BY 1, 2
