SELECT *, count(*) AS row_count
FROM (
    SELECT 'silver_customers', 'city', city FROM silver_customers
    UNION ALL SELECT 'silver_products', 'category', category FROM silver_products
    UNION ALL SELECT 'silver_orders', 'status', status FROM silver_orders
    UNION ALL SELECT 'silver_payments', 'method', method FROM silver_payments
    UNION ALL SELECT 'silver_marketing_spend', 'channel', channel FROM silver_marketing_spend
) cells(table_name, column_name, value)
GROUP BY ALL
