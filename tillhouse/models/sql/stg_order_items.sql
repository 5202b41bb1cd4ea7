SELECT DISTINCT ON (order_id, product_id, quantity, item_price, created_at) *
FROM silver_order_items
ORDER BY order_item_id
