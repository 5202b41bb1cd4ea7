SELECT
    session_id,
    min(event_ts) AS session_start,
    (session_start AT TIME ZONE 'UTC')::DATE AS session_date,
    max(customer_id) AS customer_id,
    max(device) AS device,
    count(*) AS events,
    list_contains(list(event_type), 'product_view')::INT AS reached_product_view,
    list_contains(list(event_type), 'add_to_cart')::INT AS reached_add_to_cart,
    list_contains(list(event_type), 'checkout')::INT AS reached_checkout,
    list_contains(list(event_type), 'purchase')::INT AS reached_purchase
FROM silver_web_events
GROUP BY session_id
