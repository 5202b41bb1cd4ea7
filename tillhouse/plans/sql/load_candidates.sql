-- The rows a valid load can copy: those whose changed_at is after the mark.
SELECT
    table_name, id, last_loaded_at,
    CASE
        WHEN load_type = 'full' THEN if(
            ingest_date = max(ingest_date) OVER (PARTITION BY table_name),
            'infinity'::TIMESTAMPTZ,
            NULL
        )
        WHEN watermark_column = 'created_at' THEN created_at
        WHEN watermark_column = 'paid_at' THEN paid_at
        ELSE updated_at
    END AS changed_at
FROM valid_loads
JOIN database_rows USING (table_name)
