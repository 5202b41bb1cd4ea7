SELECT DISTINCT ON (order_id) * EXCLUDE (updated_at)
FROM silver_payments
ORDER BY paid_at, payment_id
