SELECT load_control.*
FROM load_control
JOIN (VALUES
    ('raw_customers', ['updated_at']),
    ('raw_products', ['updated_at']),
    ('raw_orders', ['created_at', 'updated_at']),
    ('raw_order_items', ['created_at']),
    ('raw_payments', ['paid_at', 'updated_at'])
) known(table_name, times) USING (table_name)
WHERE load_type = 'full' OR (load_type = 'incremental' AND list_contains(times, watermark_column))
