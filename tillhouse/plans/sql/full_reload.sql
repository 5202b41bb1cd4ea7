SELECT
    v.table_name, count(changed_at) AS bronze_rows, count(DISTINCT id) AS silver_rows,
    TIMESTAMPTZ '2026-09-07 19:30:00+00' AS last_loaded_at
FROM valid_loads v
LEFT JOIN load_candidates c
    ON c.table_name = v.table_name AND changed_at > TIMESTAMPTZ '1900-01-01 00:00:00+00'
GROUP BY v.table_name
