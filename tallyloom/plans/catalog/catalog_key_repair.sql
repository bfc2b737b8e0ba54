-- The subscribers and subscriptions that go or move when both natural keys are enforced.
WITH people AS (
    SELECT subscriber_id, min(subscriber_id) OVER (PARTITION BY name, address) AS heir
    FROM subscribers
),
pointed AS (
    SELECT subscription_id, subscriber_id, coalesce(heir, subscriber_id) AS final_id,
           CASE WHEN final_id IS NULL OR magazine_id IS NULL THEN subscription_id
                ELSE min(subscription_id) OVER (PARTITION BY final_id, magazine_id) END AS kept_id
    FROM subscriptions
    LEFT JOIN people USING (subscriber_id)
)
SELECT 'subscribers' AS table_name, subscriber_id AS row_id, 'removed' AS action,
       heir AS kept_id, heir AS subscriber_id
FROM people
WHERE heir <> people.subscriber_id
UNION ALL
SELECT 'subscriptions', subscription_id,
       CASE WHEN kept_id = subscription_id THEN 'moved' ELSE 'removed' END, kept_id, final_id
FROM pointed
WHERE kept_id <> subscription_id OR final_id <> subscriber_id
