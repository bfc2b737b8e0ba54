-- One row per array position of each good roster file.
WITH parsed AS MATERIALIZED (
    SELECT file_id, CAST(content AS JSON) AS body
    FROM inbound_files
    -- The JSON reader also takes NaN and trailing commas, so those are looked for outside strings.
    WHERE feed = 'roster' AND json_valid(content) AND NOT regexp_matches(
        regexp_replace(content, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
    )
),
arrays AS (
    SELECT file_id, body -> '$.Name[*]' AS names, body -> '$.Age[*]' AS ages,
           body -> '$.City[*]' AS cities, body -> '$.Salary[*]' AS salaries
    FROM parsed
    WHERE json_type(body, '$.Name') = 'ARRAY' AND json_type(body, '$.Age') = 'ARRAY'
      AND json_type(body, '$.City') = 'ARRAY' AND json_type(body, '$.Salary') = 'ARRAY'
),
roster_rows AS (
    SELECT file_id, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS row_index,
           unnest(names) ->> '$' AS name, CAST(unnest(ages) AS DOUBLE) AS age,
           unnest(cities) ->> '$' AS city, CAST(unnest(salaries) AS DOUBLE) AS salary
    FROM arrays
    WHERE len(ages) = len(names) AND len(cities) = len(names) AND len(salaries) = len(names)
      AND list_has_all(['NULL', 'VARCHAR'], [json_type(text) FOR text IN names || cities])
      AND list_has_all(
          ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
          [json_type(number) FOR number IN ages || salaries]
      )
)
SELECT * FROM roster_rows
