SELECT
    strftime(order_date, '%Y-%m') AS year_month, category, sum(gross_revenue) AS revenue,
    count(*) - count(unit_cost) AS uncosted_lines,
    coalesce(sum(quantity * unit_cost), 0) AS cost,
    coalesce(sum(gross_revenue - quantity * unit_cost), 0) AS margin
FROM (
    SELECT *, (
        SELECT supplier_cost::DECIMAL(23, 2) FROM silver_supplier_prices
        WHERE product_id = s.product_id AND supplier_cost IS NOT NULL
            AND effective_date <= order_date
        ORDER BY effective_date DESC, supplier_cost LIMIT 1
    ) AS unit_cost
    FROM billable_sales s
    WHERE status <> 'Returned'
)
LEFT JOIN silver_products USING (product_id)
GROUP BY ALL
