SELECT
    order_id, status, order_amount, lines_total, paid_amount,
    CASE
        WHEN status IS NULL THEN 'unmapped_status'
        WHEN lines_total IS NULL THEN 'no_lines'
        WHEN order_amount <> lines_total THEN 'header_differs'
        WHEN status = 'Cancelled' AND paid_amount IS NOT NULL THEN 'paid_but_cancelled'
        WHEN status <> 'Cancelled' AND paid_amount IS NULL THEN 'unpaid'
        WHEN paid_amount <> lines_total THEN 'payment_differs'
    END AS problem
FROM order_ledger
WHERE problem IS NOT NULL
