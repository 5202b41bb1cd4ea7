SELECT DISTINCT ON (order_item_id)
    * EXCLUDE (ingest_date) REPLACE (item_price::DECIMAL(12, 2) AS item_price)
FROM raw_order_items
WHERE order_item_id IS NOT NULL
ORDER BY ingest_date, order_id, product_id, quantity, item_price, created_at
