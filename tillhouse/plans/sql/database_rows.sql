-- The id, night and timestamp columns of every row of the five database tables.
SELECT 'raw_customers' AS table_name, customer_id AS id, ingest_date, updated_at FROM raw_customers
UNION ALL BY NAME
SELECT 'raw_products' AS table_name, product_id AS id, ingest_date, updated_at FROM raw_products
UNION ALL BY NAME
SELECT 'raw_orders' AS table_name, order_id AS id, ingest_date, created_at, updated_at
FROM raw_orders
UNION ALL BY NAME
SELECT 'raw_order_items' AS table_name, order_item_id AS id, ingest_date, created_at
FROM raw_order_items
UNION ALL BY NAME
SELECT 'raw_payments' AS table_name, payment_id AS id, ingest_date, paid_at, updated_at
FROM raw_payments
