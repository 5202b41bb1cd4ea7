SELECT
    count(*) FILTER (status <> 'Cancelled') AS billable_orders,
    coalesce(sum(lines_total) FILTER (status <> 'Cancelled'), 0) AS gross_revenue,
    count(paid_amount) AS paid_orders,
    coalesce(sum(paid_amount), 0) AS payments_total,
    payments_total - gross_revenue AS difference,
    difference = 0 AS reconciled
FROM order_ledger
WHERE order_date <= DATE '2026-08-31'
