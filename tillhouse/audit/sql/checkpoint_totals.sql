SELECT
    (SELECT count(*) FROM dim_customer) AS customer_count,
    (SELECT count(DISTINCT city) FROM dim_customer) AS city_count,
    (SELECT count(*) FROM silver_products) AS product_count,
    (SELECT count(DISTINCT category) FROM silver_products) AS category_count,
    (SELECT count(*) FROM stg_orders WHERE order_date <= DATE '2026-08-31') AS order_count,
    (SELECT count(*) FROM fact_sales WHERE order_date <= DATE '2026-08-31') AS line_count,
    (SELECT count(*) FROM silver_marketing_spend) AS marketing_rows,
    (SELECT coalesce(sum(spend_amount), 0) FROM silver_marketing_spend) AS marketing_spend,
    (SELECT coalesce(sum(clicks), 0)::BIGINT FROM silver_marketing_spend) AS marketing_clicks,
    (SELECT count(*) FROM current_supplier_cost) AS supplier_rows,
    (SELECT coalesce(sum(supplier_cost), 0) FROM current_supplier_cost) AS supplier_cost_total,
    (SELECT count(*) FROM web_events_quarantine) AS quarantined_lines,
    (SELECT count(*) FROM silver_web_events) AS clean_events,
    (SELECT count(*) FROM fact_web_sessions) AS session_count,
    (SELECT count(*) FROM stg_payments) AS payment_count,
    (SELECT coalesce(sum(amount), 0) FROM stg_payments) AS payments_total
