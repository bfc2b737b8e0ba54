-- The first of each set of identical records, with their number.
SELECT min(record_id) AS record_id, name, age, salary, hire_date, department, city, scores,
       count(*) AS copies
FROM staff_records
GROUP BY ALL
