SELECT table_name, row_count, amount_total::DECIMAL(38, 2) AS amount_total
FROM (
    SELECT 'silver_customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver_products', count(*), sum(unit_price) FROM silver_products
    UNION ALL SELECT 'silver_supplier_prices', count(*), sum(supplier_cost)
        FROM silver_supplier_prices
    UNION ALL SELECT 'silver_marketing_spend', count(*), sum(spend_amount)
        FROM silver_marketing_spend
    UNION ALL SELECT 'silver_orders', count(*), sum(order_amount) FROM silver_orders
    UNION ALL SELECT 'silver_payments', count(*), sum(amount) FROM silver_payments
    UNION ALL SELECT 'silver_order_items', count(*), sum(item_price) FROM silver_order_items
    UNION ALL SELECT 'silver_web_events', count(*), NULL FROM silver_web_events
    UNION ALL SELECT 'web_events_quarantine', count(*), NULL FROM web_events_quarantine
    UNION ALL SELECT 'dq_log', count(*), NULL FROM dq_log
) totals(table_name, row_count, amount_total)
