-- Requested magazine names in book-title capitalisation. upper and lower map one code point to one
-- here, so the Latin and Greek letters that need more are spelled out.
WITH titles AS (
    SELECT DISTINCT request_id, regexp_extract_all(magazine_name, '[^\t-\r\x{85}\p{Z}]+') AS words
    FROM intake_requests
    WHERE magazine_name IS NOT NULL
),
placed AS (
    SELECT request_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS word_count
    FROM titles
),
styled AS (
    SELECT request_id, place,
           CASE WHEN place NOT IN (1, word_count)
                 AND word IN ('a', 'on', 'an', 'the', 'of', 'and', 'is', 'in') THEN word
                ELSE translate(upper(replace(word[1], 'ß', 'S')), 'ǄǇǊǱ', 'ǅǈǋǲ')
                    || CASE WHEN word[1] = 'ß' THEN 's' ELSE '' END
                    || lower(replace(
                        regexp_replace(word, '(\pL)Σ($|\PL)', '\1ς\2', 'g')[2:],
                        'İ', 'i' || chr(775)
                    ))
           END AS styled_word
    FROM placed
)
SELECT request_id, coalesce(string_agg(styled_word, ' ' ORDER BY place), '') AS title
FROM titles
LEFT JOIN styled USING (request_id)
GROUP BY request_id
