SELECT
    table_name,
    if(table_name < 'raw_orders', done.last_loaded_at, given.last_loaded_at) AS mark_at_stop,
    rows_copied,
    done.last_loaded_at
FROM bronze_ingest done
JOIN load_control given USING (table_name)
