-- Every cell of every CSV file, under the narrowest type that holds its column in that file.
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
used_cells AS (
    SELECT file_id, line_no, generate_subscripts(cells, 1) AS place,
           unnest(header) AS column_name, unnest(cells) AS cell
    FROM split_lines
    JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(cells) = len(header)
),
types AS (
    SELECT file_id, place,
           CASE WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                              AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(
                    cell, '( *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *)?'
                )) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM used_cells
    GROUP BY file_id, place
)
SELECT file_id, line_no, CAST(place - 1 AS INTEGER) AS column_index, column_name, inferred_type,
       CASE WHEN inferred_type = 'bigint' THEN try_cast(cell AS BIGINT) END AS bigint_value,
       CASE WHEN inferred_type = 'double' THEN try_cast(cell AS DOUBLE) END AS double_value,
       CASE WHEN inferred_type = 'string' THEN nullif(cell, '') END AS string_value
FROM used_cells
JOIN types USING (file_id, place)
