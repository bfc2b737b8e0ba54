-- The last delivered record for each employee id, taken as text.
WITH files AS (
    SELECT *, string_split_regex(coalesce(content, ''), '\r?\n') AS all_lines
    FROM inbound_files
    WHERE feed = 'employees'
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
        SELECT file_id FROM files WHERE all_lines[1] = 'employee_id,first_name,last_name,phone'
    )
),
delivered AS (
    SELECT file_id, line_no, cells[1] AS employee_id,
           cells[2] AS first_name, cells[3] AS last_name, cells[4] AS phone
    FROM records
    WHERE len(cells) = 4
)
SELECT employee_id, first_name, last_name, phone,
       count(*) OVER (PARTITION BY employee_id) AS record_count
FROM delivered
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY file_id DESC, line_no DESC) = 1
