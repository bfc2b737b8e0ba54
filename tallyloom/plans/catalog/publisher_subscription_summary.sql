-- Each publisher's magazines, subscriptions and readers on 1 January 2025.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(expiration_date, '\d{4}-\d\d-\d\d')
                 AND expiration_date >= '0001'
                THEN try_cast(expiration_date AS DATE) END AS expires
    FROM subscriptions
)
SELECT publisher_id, publishers.name AS publisher_name,
       count(DISTINCT magazine_id) AS magazine_count,
       count(*) FILTER (WHERE expires >= DATE '2025-01-01') AS active_count,
       count(*) FILTER (WHERE expires < DATE '2025-01-01') AS expired_count,
       count(subscription_id) FILTER (WHERE expires IS NULL) AS undated_count,
       count(DISTINCT subscriber_id) FILTER (WHERE expires >= DATE '2025-01-01') AS active_readers
FROM publishers
LEFT JOIN magazines USING (publisher_id)
LEFT JOIN dated USING (magazine_id)
GROUP BY publisher_id, publishers.name
