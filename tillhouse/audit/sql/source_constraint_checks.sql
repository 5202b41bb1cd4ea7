SELECT
    t.table_name,
    unnest(['id_not_null', 'id_unique']) AS check_name,
    unnest([
        coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT, count(id) FILTER (copies > 1)
    ]) AS violations
FROM unnest(['raw_customers', 'raw_products', 'raw_orders', 'raw_order_items', 'raw_payments'])
    t(table_name)
LEFT JOIN (SELECT table_name, id, ingest_date, count(*) AS copies FROM database_rows GROUP BY ALL)
    USING (table_name)
GROUP BY t.table_name
UNION ALL SELECT 'raw_customers', 'email_unique', count(*)
    FROM (SELECT 1 FROM silver_customers GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'raw_products', 'price_not_negative', count(*)
    FROM silver_products WHERE unit_price < 0
UNION ALL SELECT 'raw_order_items', 'quantity_positive', count(*)
    FROM silver_order_items WHERE quantity < 1
UNION ALL SELECT 'raw_orders', 'customer_known', count(*)
    FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
UNION ALL SELECT 'raw_order_items', 'order_known', count(*)
    FROM silver_order_items ANTI JOIN silver_orders USING (order_id)
UNION ALL SELECT 'raw_order_items', 'product_known', count(*)
    FROM silver_order_items ANTI JOIN silver_products USING (product_id)
UNION ALL SELECT 'raw_payments', 'order_known', count(*)
    FROM silver_payments ANTI JOIN silver_orders USING (order_id)
