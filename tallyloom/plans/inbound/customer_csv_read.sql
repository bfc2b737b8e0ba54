-- The good lines of customer files, placed by their own headers.
WITH files AS (
    SELECT *, string_split_regex(coalesce(content, ''), '\r?\n') AS all_lines
    FROM inbound_files
    WHERE feed = 'customers'
),
lines AS (
    SELECT file_id, generate_subscripts(all_lines, 1) AS line_no, unnest(all_lines) AS line
    FROM files
),
split_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               CASE WHEN cell LIKE '"%' THEN replace(cell[2:-3], '""', '"')
                    ELSE rtrim(cell, ',') END
               FOR cell IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
           ] END AS cells
    FROM lines
    WHERE line <> ''
),
headers AS (
    SELECT file_id, cells AS header FROM split_lines WHERE line_no = 1
),
placed AS (
    SELECT file_id, line_no, cells[list_position(header, 'customer_id')] AS id_text,
           nullif(cells[list_position(header, 'customer_name')], '') AS customer_name,
           nullif(cells[list_position(header, 'contact')], '') AS contact,
           nullif(cells[list_position(header, 'street')], '') AS street,
           nullif(cells[list_position(header, 'city')], '') AS city,
           nullif(cells[list_position(header, 'country')], '') AS country,
           nullif(cells[list_position(header, 'postal_code')], '') AS postal_code,
           nullif(cells[list_position(header, 'phone')], '') AS phone
    FROM split_lines
    JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(cells) = 8 AND list_sort(header) = [
        'city', 'contact', 'country', 'customer_id', 'customer_name', 'phone', 'postal_code',
        'street'
    ]
),
delivered AS (
    SELECT file_id, line_no, try_cast(id_text AS BIGINT) AS customer_id,
           * EXCLUDE (file_id, line_no, id_text)
    FROM placed
    WHERE regexp_full_match(id_text, ' *[+-]?[0-9]+ *') AND customer_id IS NOT NULL
)
SELECT * FROM delivered
