SELECT table_name, unnest(['rows', 'columns']) AS metric, unnest([n, width]) AS metric_value
FROM (
    SELECT 'raw_customers', count(*), 7 FROM raw_customers
    UNION ALL SELECT 'raw_products', count(*), 6 FROM raw_products
    UNION ALL SELECT 'raw_orders', count(*), 8 FROM raw_orders
    UNION ALL SELECT 'raw_order_items', count(*), 7 FROM raw_order_items
    UNION ALL SELECT 'raw_payments', count(*), 7 FROM raw_payments
    UNION ALL SELECT 'raw_supplier_prices', count(*), 5 FROM raw_supplier_prices
    UNION ALL SELECT 'raw_marketing_spend', count(*), 6 FROM raw_marketing_spend
    UNION ALL SELECT 'raw_clickstream', count(*), 3 FROM raw_clickstream
) sizes(table_name, n, width)
UNION ALL
SELECT 'raw_customers', 'test_accounts', count(*)
FROM raw_customers WHERE ends_with(email, '@shop-test.example')
UNION ALL
SELECT 'raw_orders', 'placeholder_dates', count(*)
FROM raw_orders WHERE order_date = DATE '1900-01-01'
UNION ALL
SELECT 'raw_order_items', 'duplicate_lines',
    count(*) - count(DISTINCT (order_id, product_id, quantity, item_price, created_at))
FROM raw_order_items
UNION ALL
SELECT 'raw_payments', 'retried_orders', count(*)
FROM (SELECT 1 FROM raw_payments GROUP BY order_id HAVING count(*) > 1)
