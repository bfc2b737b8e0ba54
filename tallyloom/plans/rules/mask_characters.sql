-- Phones and names with every code point outside the allowed set replaced by an underscore.
SELECT customer_id,
       CASE WHEN phone IS NOT NULL THEN coalesce(array_to_string([
           CASE WHEN contains('+-().9', point) THEN point ELSE '_' END
           FOR point IN regexp_extract_all(phone, '(?s).')
       ], ''), '') END AS masked_phone,
       CASE WHEN customer_name IS NOT NULL AND contact IS NOT NULL THEN coalesce(array_to_string([
           CASE WHEN contains(contact, point) THEN point ELSE '_' END
           FOR point IN regexp_extract_all(customer_name, '(?s).')
       ], ''), '') END AS masked_name
FROM customers
