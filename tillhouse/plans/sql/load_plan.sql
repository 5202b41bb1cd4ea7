SELECT
    table_name,
    load_type,
    given.last_loaded_at,
    CASE
        WHEN table_name NOT IN (
            'raw_customers', 'raw_products', 'raw_orders', 'raw_order_items', 'raw_payments'
        ) THEN 'unknown_table'
        WHEN load_type NOT IN ('full', 'incremental') THEN 'unknown_load_type'
        WHEN outcome = 'invalid' THEN 'no_watermark_column'
    END AS fault,
    if(outcome = 'invalid', NULL, rows_copied) AS rows_waiting
FROM load_control given
JOIN bronze_ingest USING (table_name)
