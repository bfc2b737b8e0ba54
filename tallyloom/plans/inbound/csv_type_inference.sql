-- The narrowest type that holds every cell of each column of each CSV file.
WITH files AS (
    SELECT *, string_split_regex(coalesce(content, ''), '\r?\n') AS all_lines
    FROM inbound_files
    WHERE file_name LIKE '%.csv'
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
named AS (
    SELECT file_id, generate_subscripts(header, 1) AS place, unnest(header) AS column_name
    FROM headers
),
used_cells AS (
    SELECT file_id, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM split_lines
    JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(cells) = len(header)
),
tested AS (
    SELECT file_id, place,
           bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                    AND try_cast(cell AS BIGINT) IS NOT NULL) AS all_whole,
           bool_and(regexp_full_match(
               cell, '( *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *)?'
           )) AS all_decimal,
           count(*) FILTER (WHERE regexp_matches(cell, '^ *0[0-9]')) AS padded
    FROM used_cells
    GROUP BY file_id, place
)
SELECT file_id, CAST(place - 1 AS INTEGER) AS column_index, column_name,
       CASE WHEN all_whole THEN 'bigint' WHEN all_decimal THEN 'double' ELSE 'string' END
           AS inferred_type,
       CASE WHEN all_decimal THEN padded ELSE 0 END AS lossy_cells
FROM named
LEFT JOIN tested USING (file_id, place)
