-- Distinct names and addresses, stored or requested.
SELECT name, address FROM subscribers
UNION
SELECT name, address FROM intake_requests WHERE kind = 'subscriber'
