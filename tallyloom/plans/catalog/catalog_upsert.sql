-- The answer to each catalogue request. A key's first valid request inserts it unless it is
-- stored; a request finds a key that is stored or was inserted no later than itself.
WITH asked_publishers AS (
    SELECT DISTINCT * FROM intake_requests WHERE kind = 'publisher'
),
new_publishers AS (
    SELECT name, min(request_id) AS added_by,
           (SELECT coalesce(max(publisher_id), 0) FROM publishers)
               + row_number() OVER (ORDER BY min(request_id)) AS row_id
    FROM asked_publishers
    ANTI JOIN publishers USING (name)
    WHERE name IS NOT NULL
    GROUP BY name
),
all_publishers AS (
    SELECT name, NULL AS added_by, min(publisher_id) AS row_id
    FROM publishers
    GROUP BY name
    UNION ALL
    SELECT * FROM new_publishers
),
asked_magazines AS (
    SELECT DISTINCT * FROM intake_requests
    WHERE kind = 'magazine' AND publisher_name IN (SELECT name FROM all_publishers)
),
new_magazines AS (
    SELECT name, min(request_id) AS added_by,
           (SELECT coalesce(max(magazine_id), 0) FROM magazines)
               + row_number() OVER (ORDER BY min(request_id)) AS row_id
    FROM asked_magazines
    ANTI JOIN magazines USING (name)
    WHERE name IS NOT NULL
    GROUP BY name
),
all_magazines AS (
    SELECT name, NULL AS added_by, min(magazine_id) AS row_id
    FROM magazines
    GROUP BY name
    UNION ALL
    SELECT * FROM new_magazines
),
asked_subscribers AS (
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
),
all_subscribers AS (
    SELECT name, address, NULL AS added_by, min(subscriber_id) AS row_id
    FROM subscribers
    GROUP BY name, address
    UNION ALL
    SELECT * FROM new_subscribers
),
asked_signups AS (
    SELECT DISTINCT request_id, kind, s.row_id AS subscriber_id, m.row_id AS magazine_id,
           expiration_date
    FROM intake_requests AS r
    JOIN (SELECT name, min(row_id) AS row_id FROM all_subscribers GROUP BY name) AS s USING (name)
    JOIN all_magazines AS m ON m.name = r.magazine_name
    WHERE kind = 'signup'
),
new_subscriptions AS (
    SELECT subscriber_id, magazine_id, min(request_id) AS added_by,
           (SELECT coalesce(max(subscription_id), 0) FROM subscriptions)
               + row_number() OVER (ORDER BY min(request_id)) AS row_id
    FROM asked_signups
    ANTI JOIN subscriptions USING (subscriber_id, magazine_id)
    WHERE expiration_date IS NOT NULL
    GROUP BY subscriber_id, magazine_id
),
all_subscriptions AS (
    SELECT subscriber_id, magazine_id, NULL AS added_by, min(subscription_id) AS row_id
    FROM subscriptions
    GROUP BY subscriber_id, magazine_id
    UNION ALL
    SELECT * FROM new_subscriptions
),
found AS (
    SELECT request_id, kind, added_by, row_id
    FROM asked_publishers JOIN all_publishers USING (name)
    UNION ALL
    SELECT request_id, kind, added_by, row_id
    FROM asked_magazines JOIN all_magazines USING (name)
    UNION ALL
    SELECT request_id, kind, added_by, row_id
    FROM asked_subscribers JOIN all_subscribers USING (name, address)
    UNION ALL
    SELECT request_id, kind, added_by, row_id
    FROM asked_signups JOIN all_subscriptions USING (subscriber_id, magazine_id)
)
SELECT DISTINCT r.request_id, r.kind,
       CASE WHEN row_id IS NULL THEN 'rejected'
            WHEN added_by = r.request_id THEN 'inserted'
            ELSE 'exists' END AS status,
       row_id
FROM intake_requests AS r
LEFT JOIN (SELECT * FROM found WHERE added_by IS NULL OR added_by <= request_id) USING (request_id)
WHERE r.kind IN ('publisher', 'magazine', 'subscriber', 'signup')
