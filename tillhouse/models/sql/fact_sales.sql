SELECT
    order_item_id, order_id, customer_id, product_id, order_date, quantity, item_price,
    (quantity::DECIMAL(23, 0) * item_price)::DECIMAL(23, 2) AS gross_revenue, status
FROM stg_order_items
JOIN stg_orders USING (order_id)
