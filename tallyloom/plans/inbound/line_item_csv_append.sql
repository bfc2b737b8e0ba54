-- The status of every delivered sales line, with the numbers of those that are appended.
WITH files AS (
    SELECT *, string_split_regex(coalesce(content, ''), '\r?\n') AS all_lines
    FROM inbound_files
    WHERE feed = 'line_items'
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
records AS (
    SELECT * FROM split_lines
    WHERE line_no > 1 AND file_id IN (
        SELECT file_id FROM files WHERE all_lines[1] = 'line_item_id,order_id,product_id,quantity'
    )
),
parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *')
             THEN try_cast(cell AS BIGINT) END
        FOR cell IN cells
    ] AS numbers
    FROM records
),
checked AS (
    SELECT *,
           CASE WHEN len(cells) IS DISTINCT FROM 4 THEN 'malformed'
                WHEN numbers[1] IS NULL
                  OR list_count(numbers) <> len([cell FOR cell IN cells IF cell <> ''])
                    THEN 'bad_value'
                WHEN (cells[2] <> '' AND numbers[2] NOT IN (SELECT order_id FROM order_headers))
                  OR (cells[3] <> '' AND numbers[3] NOT IN (SELECT product_id FROM products))
                    THEN 'orphan'
                WHEN numbers[1] IN (SELECT line_item_id FROM line_items) THEN 'duplicate'
           END AS fault
    FROM parsed
),
classified AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER arrivals > 1 THEN 'duplicate'
                ELSE 'appended' END AS status
    FROM checked
    WINDOW arrivals AS (PARTITION BY numbers[1], fault ORDER BY file_id, line_no)
)
SELECT file_id, line_no, status,
       CASE WHEN status = 'appended' THEN numbers[1] END AS line_item_id,
       CASE WHEN status = 'appended' THEN numbers[2] END AS order_id,
       CASE WHEN status = 'appended' THEN numbers[3] END AS product_id,
       CASE WHEN status = 'appended' THEN numbers[4] END AS quantity
FROM classified
