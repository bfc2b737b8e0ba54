-- One version for each run of an employee's delivered records with the same name and phone.
WITH files AS (
    SELECT *, string_split_regex(coalesce(content, ''), '\r?\n') AS all_lines
    FROM inbound_files
    WHERE feed = 'employees' AND all_lines[1] = 'employee_id,first_name,last_name,phone'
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
delivered AS (
    SELECT file_id, line_no, try_cast(cells[1] AS BIGINT) AS employee_id, cells[2:] AS fields
    FROM split_lines
    WHERE line_no > 1 AND len(cells) = 4
      AND regexp_full_match(cells[1], ' *[+-]?[0-9]+ *') AND employee_id IS NOT NULL
),
compared AS (
    SELECT *, fields IS DISTINCT FROM lag(fields) OVER arrivals AS changed
    FROM delivered
    WINDOW arrivals AS (PARTITION BY employee_id ORDER BY file_id, line_no)
),
numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY employee_id ORDER BY file_id, line_no) AS run
    FROM compared
)
SELECT employee_id, CAST(run AS BIGINT) AS version_no,
       fields[1] AS first_name, fields[2] AS last_name, fields[3] AS phone,
       count(*) AS record_count, min(file_id) AS from_file_id,
       lead(min(file_id)) OVER (PARTITION BY employee_id ORDER BY run) AS to_file_id
FROM numbered
GROUP BY employee_id, run, fields
