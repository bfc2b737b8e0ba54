-- The refused files and lines of each feed, by the first rule that they break.
WITH files AS (
    SELECT *, string_split_regex(coalesce(content, ''), '\r?\n') AS all_lines
    FROM inbound_files
    WHERE feed IN ('minutes', 'employees', 'customers', 'line_items')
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
checked_files AS (
    SELECT file_id, feed,
           CASE feed
               WHEN 'minutes' THEN true
               WHEN 'employees' THEN all_lines[1] = 'employee_id,first_name,last_name,phone'
               WHEN 'line_items' THEN all_lines[1] = 'line_item_id,order_id,product_id,quantity'
               ELSE list_sort(cells) IS NOT DISTINCT FROM [
                   'city', 'contact', 'country', 'customer_id', 'customer_name', 'phone',
                   'postal_code', 'street'
               ]
           END AS accepted,
           coalesce(list_position(cells, 'customer_id'), 1) AS id_place
    FROM files
    LEFT JOIN (SELECT * FROM split_lines WHERE line_no = 1) USING (file_id)
),
records AS (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN try_cast(cell AS BIGINT) END
        FOR cell IN cells
    ] AS numbers
    FROM split_lines
    JOIN checked_files USING (file_id)
    WHERE accepted AND line_no > 1
),
checked_lines AS (
    SELECT *,
           CASE WHEN len(cells) IS DISTINCT FROM
                     CASE feed WHEN 'minutes' THEN 2 WHEN 'customers' THEN 8 ELSE 4 END
                    THEN 'malformed'
                WHEN feed = 'minutes' AND (
                    regexp_full_match(cells[2], '[A-Za-z]+ +\d\d?, +\d{4}')
                    AND try_strptime(regexp_replace(cells[2], ' +', ' ', 'g'), '%B %d, %Y')
                        >= DATE '0001-01-01'
                ) IS NOT TRUE THEN 'bad_value'
                WHEN feed IN ('customers', 'line_items') AND numbers[id_place] IS NULL
                    THEN 'bad_value'
                WHEN feed <> 'line_items' THEN NULL
                WHEN list_count(numbers) <> len([cell FOR cell IN cells IF cell <> ''])
                    THEN 'bad_value'
                WHEN (cells[2] <> '' AND numbers[2] NOT IN (SELECT order_id FROM order_headers))
                  OR (cells[3] <> '' AND numbers[3] NOT IN (SELECT product_id FROM products))
                    THEN 'orphan'
                WHEN numbers[1] IN (SELECT line_item_id FROM line_items) THEN 'duplicate'
           END AS fault
    FROM records
),
rosters AS MATERIALIZED (
    SELECT file_id, CAST(content AS JSON) AS body
    FROM inbound_files
    -- The JSON reader also takes NaN and trailing commas, so those are looked for outside strings.
    WHERE feed = 'roster' AND json_valid(content) AND NOT regexp_matches(
        regexp_replace(content, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
    )
),
roster_types AS (
    SELECT file_id, json_type(body, '$.Name[*]') AS names, json_type(body, '$.Age[*]') AS ages,
           json_type(body, '$.City[*]') AS cities, json_type(body, '$.Salary[*]') AS salaries
    FROM rosters
    WHERE json_type(body, '$.Name') = 'ARRAY' AND json_type(body, '$.Age') = 'ARRAY'
      AND json_type(body, '$.City') = 'ARRAY' AND json_type(body, '$.Salary') = 'ARRAY'
),
good_rosters AS (
    SELECT file_id
    FROM roster_types
    WHERE len(ages) = len(names) AND len(cities) = len(names) AND len(salaries) = len(names)
      AND list_has_all(['NULL', 'VARCHAR'], names || cities)
      AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], ages || salaries)
),
refusals AS (
    SELECT feed, file_id, 'bad_header' AS reason, 0 AS lines FROM checked_files WHERE NOT accepted
    UNION ALL
    SELECT feed, file_id, 'bad_json', 0
    FROM inbound_files ANTI JOIN good_rosters USING (file_id)
    WHERE feed = 'roster'
    UNION ALL
    SELECT feed, file_id, coalesce(fault, 'duplicate'), 1
    FROM checked_lines
    QUALIFY fault IS NOT NULL OR feed = 'line_items'
        AND row_number() OVER (PARTITION BY feed, numbers[1], fault ORDER BY file_id, line_no) > 1
)
SELECT feed, reason, count(DISTINCT file_id) AS file_count, CAST(sum(lines) AS BIGINT) AS line_count
FROM refusals
GROUP BY feed, reason
