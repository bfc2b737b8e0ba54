-- Subscriptions of known subscribers to known magazines, with both names.
SELECT subscription_id, subscriber_id, subscribers.name AS subscriber_name,
       magazine_id, magazines.name AS magazine_name, expiration_date
FROM subscriptions
JOIN subscribers USING (subscriber_id)
JOIN magazines USING (magazine_id)
