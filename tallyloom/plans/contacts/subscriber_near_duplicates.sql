-- Each subscriber's closest earlier namesake at the same address, by comparing every pair there.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS name,
        regexp_replace(address, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS address
    )
    FROM subscribers
),
people AS (
    SELECT * REPLACE (
        upper(replace(name, 'ß', 'SS')) AS name,
        upper(replace(address, 'ß', 'SS')) AS address
    )
    FROM stripped
),
pairs AS (
    SELECT later.subscriber_id, earlier.subscriber_id AS duplicate_of,
           later.name AS a, earlier.name AS b,
           list_distinct(regexp_extract_all(later.name || earlier.name, '(?s).')) AS alphabet
    FROM people AS later
    JOIN people AS earlier ON earlier.address = later.address
                          AND earlier.subscriber_id < later.subscriber_id
    WHERE later.address <> '' AND later.name <> '' AND earlier.name <> ''
),
recoded AS (
    -- levenshtein counts bytes here, so each pair's characters are first mapped to single bytes.
    SELECT *, array_to_string(alphabet, '') AS characters,
           array_to_string([chr(CAST(i AS INTEGER)) FOR i IN range(1, len(alphabet) + 1)], '')
               AS codes
    FROM pairs
)
SELECT subscriber_id, duplicate_of,
       CAST(levenshtein(translate(a, characters, codes), translate(b, characters, codes))
            AS INTEGER) AS edit_distance
FROM recoded
WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY edit_distance, duplicate_of) = 1
