-- Every subscriber.
SELECT subscriber_id, name, address FROM subscribers
