-- The magazines of the default publisher.
SELECT magazine_id, magazines.name, publishers.name AS publisher_name
FROM magazines
JOIN publishers USING (publisher_id)
WHERE publishers.name = 'Ozmerath Periodicals'
