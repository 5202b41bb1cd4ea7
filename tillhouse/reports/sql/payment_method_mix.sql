SELECT
    year_month, method, count(*) AS payment_count, sum(amount) AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share_of_month,
    count(retried) AS retried_orders, coalesce(sum(retried), 0) AS retried_amount,
    count(*) FILTER (status = 'Returned') AS returned_orders
FROM (
    SELECT *, strftime(paid_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, (
        SELECT sum(amount) FROM silver_payments
        WHERE order_id = p.order_id AND payment_id <> p.payment_id
    ) AS retried
    FROM stg_payments p
)
JOIN stg_orders USING (order_id)
GROUP BY year_month, method
