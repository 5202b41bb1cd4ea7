WITH spent AS (
    SELECT
        strftime(spend_date, '%Y-%m') AS year_month, channel, sum(spend_amount) AS paid,
        sum(clicks) AS clicks
    FROM silver_marketing_spend
    WHERE spend_date IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
),
earned AS (
    SELECT
        strftime(order_date, '%Y-%m') AS year_month, credited_channel AS channel,
        count(*) AS orders, sum(order_amount) AS income
    FROM stg_orders
    JOIN (
        SELECT order_id, arg_min(session_id, event_id) AS session_id
        FROM silver_web_events WHERE event_type = 'purchase' GROUP BY order_id
    ) USING (order_id)
    JOIN session_attribution USING (session_id)
    WHERE status <> 'Cancelled'
    GROUP BY ALL
)
SELECT
    year_month, channel, coalesce(paid, 0) AS spend, coalesce(clicks, 0)::BIGINT AS click_count,
    coalesce(orders, 0) AS order_count, coalesce(income, 0) AS revenue,
    spend::DOUBLE / nullif(order_count, 0) AS cost_per_order,
    revenue::DOUBLE / nullif(spend, 0) AS return_on_spend
FROM spent
FULL JOIN earned USING (year_month, channel)
