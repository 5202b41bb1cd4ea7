SELECT
    customer_id, product_id, count(*) AS abandoned_adds, max(event_ts) AS last_abandoned_at,
    unit_price
FROM silver_web_events e
JOIN silver_products USING (product_id)
SEMI JOIN dim_customer USING (customer_id)
WHERE event_type = 'add_to_cart' AND event_ts IS NOT NULL AND NOT EXISTS (
    FROM fact_sales s JOIN silver_orders USING (order_id)
    WHERE s.customer_id = e.customer_id AND s.product_id = e.product_id
        AND epoch(created_at) - floor(epoch(event_ts)) BETWEEN 0 AND 24 * 3600
)
GROUP BY ALL
