-- What is read back equals what was exported, except that empty text is null.
SELECT customer_id,
       nullif(customer_name, '') AS customer_name,
       nullif(contact, '') AS contact,
       nullif(street, '') AS street,
       nullif(city, '') AS city,
       nullif(country, '') AS country,
       nullif(postal_code, '') AS postal_code,
       nullif(phone, '') AS phone
FROM customers
