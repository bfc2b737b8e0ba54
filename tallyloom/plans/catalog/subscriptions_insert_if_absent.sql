-- The answer to each subscription request. One with a null id matches nothing, so each such valid
-- request inserts a row.
WITH asked AS (
    SELECT DISTINCT * FROM intake_requests WHERE kind = 'subscription'
),
inserting AS (
    SELECT request_id, subscriber_id, magazine_id, expiration_date
    FROM asked
    ANTI JOIN subscriptions USING (subscriber_id, magazine_id)
    WHERE expiration_date IS NOT NULL
      AND (subscriber_id IS NULL OR subscriber_id IN (SELECT subscriber_id FROM subscribers))
      AND (magazine_id IS NULL OR magazine_id IN (SELECT magazine_id FROM magazines))
    QUALIFY subscriber_id IS NULL OR magazine_id IS NULL
         OR request_id = min(request_id) OVER (PARTITION BY subscriber_id, magazine_id)
),
inserted AS (
    SELECT *,
           (SELECT coalesce(max(subscription_id), 0) FROM subscriptions)
               + row_number() OVER (ORDER BY request_id) AS subscription_id
    FROM inserting
),
answers AS (
    SELECT request_id, 'inserted' AS status, subscription_id, expiration_date FROM inserted
    UNION ALL
    SELECT asked.request_id, 'exists', min(subscription_id),
           arg_min(held.expiration_date, subscription_id)
    FROM asked
    JOIN (SELECT * FROM subscriptions UNION ALL BY NAME SELECT * FROM inserted) AS held
        USING (subscriber_id, magazine_id)
    WHERE held.request_id IS NULL OR held.request_id < asked.request_id
    GROUP BY asked.request_id
)
SELECT request_id, coalesce(status, 'rejected') AS status, subscription_id, answers.expiration_date
FROM asked
LEFT JOIN answers USING (request_id)
