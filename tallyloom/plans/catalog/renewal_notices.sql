-- A notice for each subscription that ends in January 2025.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(expiration_date, '\d{4}-\d\d-\d\d')
                 AND expiration_date >= '0001'
                THEN try_cast(expiration_date AS DATE) END AS expires
    FROM subscriptions
)
SELECT subscription_id, 'Hello, ' || subscribers.name || '!' AS greeting, address,
       magazines.name AS magazine_name, strftime(expires, '%B %d, %Y') AS expires_on
FROM dated
JOIN subscribers USING (subscriber_id)
JOIN magazines USING (magazine_id)
WHERE expires BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
