SELECT 'raw_customers' AS table_name, 'city' AS column_name, city AS raw_value, ingest_date
FROM raw_customers
UNION ALL SELECT 'raw_products', 'category', category, ingest_date FROM raw_products
UNION ALL SELECT 'raw_orders', 'status', status, ingest_date FROM raw_orders
UNION ALL SELECT 'raw_payments', 'method', method, ingest_date FROM raw_payments
UNION ALL SELECT 'raw_marketing_spend', 'channel', channel, ingest_date FROM raw_marketing_spend
UNION ALL SELECT 'raw_supplier_prices', 'supplier_cost', supplier_cost, ingest_date
    FROM raw_supplier_prices
UNION ALL SELECT 'raw_supplier_prices', 'effective_date', effective_date, ingest_date
    FROM raw_supplier_prices
