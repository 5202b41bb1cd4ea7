SELECT DISTINCT ON (order_id)
    order_id, customer_id,
    if(r.order_date = DATE '1900-01-01', (created_at AT TIME ZONE 'UTC')::DATE, r.order_date)
        AS order_date,
    s.value AS status, order_amount, created_at, updated_at
FROM raw_orders r
LEFT JOIN spellings s ON s.column_name = 'status'
    AND s.normal_form = lower(trim(regexp_replace(r.status, '[[:space:]]+', ' ', 'g'), ' '))
WHERE order_id IS NOT NULL
ORDER BY updated_at DESC, ingest_date, customer_id, r.order_date, r.status, order_amount, created_at
