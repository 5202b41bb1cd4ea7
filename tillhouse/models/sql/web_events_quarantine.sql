SELECT value, file_name, ingest_date
FROM click_lines
WHERE j IS NULL
