SELECT stg_orders.*, lines_total, amount AS paid_amount
FROM stg_orders
LEFT JOIN (SELECT order_id, sum(gross_revenue) AS lines_total FROM fact_sales GROUP BY ALL)
    USING (order_id)
LEFT JOIN stg_payments USING (order_id)
