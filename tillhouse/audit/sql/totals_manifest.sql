SELECT section, item, coalesce(total, 0)::DECIMAL(38, 2) AS total
FROM (
    SELECT 'rows', * FROM (VALUES
        ('dim_customer', (SELECT count(*) FROM dim_customer)),
        ('dim_product', (SELECT count(*) FROM dim_product)),
        ('stg_orders', (SELECT count(*) FROM stg_orders)),
        ('fact_sales', (SELECT count(*) FROM fact_sales)),
        ('current_supplier_cost', (SELECT count(*) FROM current_supplier_cost)),
        ('silver_marketing_spend', (SELECT count(*) FROM silver_marketing_spend)),
        ('silver_web_events', (SELECT count(*) FROM silver_web_events)),
        ('fact_web_sessions', (SELECT count(*) FROM fact_web_sessions))
    )
    UNION ALL SELECT 'money', 'gross', sum(gross_revenue) FROM billable_sales
    UNION ALL SELECT 'money', 'returned', sum(returned) FROM billable_sales
    UNION ALL SELECT 'money', 'net', sum(net) FROM billable_sales
    UNION ALL SELECT 'money', 'payments', sum(amount)
        FROM stg_payments SEMI JOIN stg_orders USING (order_id)
    UNION ALL SELECT 'orders_by_status', status, count(*) FROM stg_orders GROUP BY status
    UNION ALL SELECT 'customers_by_city', city, count(*) FROM dim_customer GROUP BY city
    UNION ALL SELECT 'spend_by_channel', channel, sum(spend_amount)
        FROM silver_marketing_spend GROUP BY channel
    UNION ALL SELECT 'events_by_type', event_type, count(*)
        FROM silver_web_events GROUP BY event_type
    UNION ALL SELECT 'funnel', stage, session_count FROM web_funnel
) entries(section, item, total)
