-- Subscriptions of known subscribers per magazine, each with price and quantity 1.
SELECT magazine_id, count(*) AS subscription_count, count(*) AS total,
       magazines.name AS magazine_name
FROM subscriptions
JOIN subscribers USING (subscriber_id)
JOIN magazines USING (magazine_id)
GROUP BY magazine_id, magazines.name
