SELECT
    order_id, customer_id, (s.order_date AT TIME ZONE 'UTC')::DATE AS order_date, status,
    amount AS order_amount,
    date_trunc('second', s.created_at + INTERVAL 500 MILLISECOND) AS created_at,
    date_trunc('second', s.updated_at + INTERVAL 500 MILLISECOND) AS updated_at,
    CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR s.order_date IS NULL OR status IS NULL
            OR s.order_amount IS NULL OR s.created_at IS NULL OR s.updated_at IS NULL
            THEN 'missing_value'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN length(status) > 20 THEN 'status_too_long'
        WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_id'
        WHEN NOT EXISTS (FROM raw_customers WHERE customer_id = s.customer_id)
            THEN 'unknown_customer'
    END AS reject_reason
FROM (SELECT *, TRY_CAST(order_amount::VARCHAR AS DECIMAL(12, 2)) AS amount FROM staged_orders) s
