-- Every document with each word's leading consonants moved to its end.
SELECT doc_id,
       CASE WHEN text IS NOT NULL THEN coalesce(array_to_string([
           regexp_replace(word, '^(qu|(?:qu|[^aeiou])*)(.*)$', '\2\1ay')
           FOR word IN regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]+')
       ], ' '), '') END AS rewritten
FROM documents
