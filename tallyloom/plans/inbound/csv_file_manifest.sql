-- Each CSV file's header, line counts and first copy.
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
counts AS (
    SELECT file_id, count(*) AS all_rows,
           count(*) FILTER (WHERE len(cells) = len(header)) AS good_rows
    FROM split_lines
    LEFT JOIN headers USING (file_id)
    WHERE line_no > 1
    GROUP BY file_id
)
SELECT file_id, feed, CASE WHEN content <> '' THEN all_lines[1] END AS header_line,
       CAST(coalesce(len(header), 0) AS INTEGER) AS column_count,
       coalesce(counts.good_rows, 0) AS good_rows,
       coalesce(all_rows - counts.good_rows, 0) AS bad_rows,
       min(file_id) OVER (PARTITION BY feed, content) AS first_copy_id
FROM files
LEFT JOIN headers USING (file_id)
LEFT JOIN counts USING (file_id)
