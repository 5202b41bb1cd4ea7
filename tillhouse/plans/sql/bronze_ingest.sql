SELECT
    table_name,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN rows_copied > 0 THEN 'loaded' ELSE 'empty' END
        AS outcome,
    rows_copied,
    if(is_valid, TIMESTAMPTZ '2026-09-06 19:30:00+00', last_loaded_at) AS last_loaded_at
FROM (
    SELECT
        *,
        table_name IN (SELECT table_name FROM valid_loads) AS is_valid,
        (
            SELECT count(*) FROM load_candidates
            WHERE table_name = c.table_name AND changed_at > last_loaded_at
        ) AS rows_copied
    FROM load_control c
)
