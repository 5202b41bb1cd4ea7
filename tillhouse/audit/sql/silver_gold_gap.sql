WITH owners AS (
    SELECT order_id, is_test FROM silver_orders LEFT JOIN silver_customers USING (customer_id)
),
judged(table_name, is_duplicate, is_test) AS (
    SELECT 'customers', false, is_test FROM silver_customers
    UNION ALL SELECT 'orders', false, is_test FROM owners
    UNION ALL
    SELECT 'order_items', order_item_id NOT IN (SELECT order_item_id FROM stg_order_items), is_test
    FROM silver_order_items LEFT JOIN owners USING (order_id)
    UNION ALL
    SELECT 'payments', payment_id NOT IN (SELECT payment_id FROM stg_payments), is_test
    FROM silver_payments LEFT JOIN owners USING (order_id)
)
SELECT
    t.table_name,
    (SELECT count(*) FROM database_rows WHERE table_name = 'raw_' || t.table_name) AS raw_rows,
    count(is_duplicate) AS silver_rows,
    count(*) FILTER (is_duplicate) AS duplicate_rows,
    count(*) FILTER (NOT is_duplicate AND is_test IS NULL) AS orphan_rows,
    count(*) FILTER (NOT is_duplicate AND is_test) AS test_rows,
    count(*) FILTER (NOT is_duplicate AND NOT is_test) AS kept_rows
FROM unnest(['customers', 'orders', 'order_items', 'payments']) t(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY t.table_name
