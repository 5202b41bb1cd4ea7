SELECT DISTINCT ON (payment_id) payment_id, order_id, amount, s.value AS method, paid_at, updated_at
FROM raw_payments r
LEFT JOIN spellings s ON s.column_name = 'method'
    AND s.normal_form = lower(trim(regexp_replace(r.method, '[[:space:]]+', ' ', 'g'), ' '))
WHERE payment_id IS NOT NULL
ORDER BY updated_at DESC, ingest_date, order_id, amount, r.method, paid_at
