SELECT
    o.order_id, created_at, count(DISTINCT payment_id) AS payment_count,
    min(paid_at) AS first_paid_at,
    CASE payment_count WHEN 0 THEN 'unpaid' WHEN 1 THEN 'paid' ELSE 'retried' END AS outcome
FROM raw_orders o
LEFT JOIN raw_payments p ON p.order_id = o.order_id AND payment_id IS NOT NULL
    AND paid_at BETWEEN created_at AND created_at + INTERVAL 1 HOUR
WHERE o.order_id IS NOT NULL
GROUP BY o.order_id, created_at
