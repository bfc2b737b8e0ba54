-- The days on which each person attended a meeting.
WITH files AS (
    SELECT *, string_split_regex(coalesce(content, ''), '\r?\n') AS all_lines
    FROM inbound_files
    WHERE feed = 'minutes'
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
attended AS (
    SELECT file_id, cells[1] AS name, cells[2] AS raw_date,
           CAST(try_strptime(regexp_replace(raw_date, ' +', ' ', 'g'), '%B %d, %Y') AS DATE)
               AS meeting_date
    FROM split_lines
    WHERE line_no > 1 AND len(cells) = 2 AND meeting_date >= DATE '0001-01-01'
      AND regexp_full_match(raw_date, '[A-Za-z]+ +\d\d?, +\d{4}')
)
SELECT name, count(DISTINCT meeting_date) AS meeting_count,
       min(meeting_date) AS first_meeting, max(meeting_date) AS last_meeting
FROM attended
GROUP BY name
