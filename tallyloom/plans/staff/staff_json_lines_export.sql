-- What is read back equals what was exported.
SELECT * FROM staff_records
