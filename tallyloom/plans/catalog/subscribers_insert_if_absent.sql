-- The stored subscribers, and one more for each new name and address that is requested.
WITH asked_subscribers AS (
    SELECT DISTINCT * FROM intake_requests WHERE kind = 'subscriber'
),
new_subscribers AS (
    SELECT name, address, min(request_id) AS added_by,
           (SELECT coalesce(max(subscriber_id), 0) FROM subscribers)
               + row_number() OVER (ORDER BY min(request_id)) AS row_id
    FROM asked_subscribers
    ANTI JOIN subscribers USING (name, address)
    WHERE name IS NOT NULL AND address IS NOT NULL
    GROUP BY name, address
)
SELECT subscriber_id, name, address, NULL AS request_id FROM subscribers
UNION ALL
SELECT row_id, name, address, added_by FROM new_subscribers
