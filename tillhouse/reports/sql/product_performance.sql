WITH interest AS (
    SELECT
        product_id,
        count(DISTINCT session_id) FILTER (event_type = 'product_view') AS views,
        count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS carts
    FROM silver_web_events
    GROUP BY ALL
),
units AS (
    SELECT product_id, sum(quantity) AS sold, sum(quantity) FILTER (status = 'Returned') AS back
    FROM billable_sales
    GROUP BY ALL
)
SELECT
    product_id, category, coalesce(views, 0) AS view_sessions, coalesce(carts, 0) AS cart_sessions,
    coalesce(sold, 0)::BIGINT AS units_sold, coalesce(back, 0)::BIGINT AS units_returned,
    cart_sessions / nullif(view_sessions, 0) AS cart_rate,
    units_returned / nullif(units_sold, 0) AS return_rate,
    ((units_sold - units_returned) * unit_margin)::DECIMAL(38, 2) AS net_margin
FROM dim_product
LEFT JOIN interest USING (product_id)
LEFT JOIN units USING (product_id)
