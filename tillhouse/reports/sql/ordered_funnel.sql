WITH paths AS (
    SELECT session_id, list({kind: event_type, ts: event_ts}) AS path
    FROM silver_web_events
    GROUP BY ALL
),
to_view AS (
    SELECT *, list_min([e.ts FOR e IN path IF e.kind = 'product_view']) AS t1 FROM paths
),
to_cart AS (
    SELECT *, list_min([e.ts FOR e IN path IF e.kind = 'add_to_cart' AND e.ts >= t1]) AS t2
    FROM to_view
),
to_checkout AS (
    SELECT *, list_min([e.ts FOR e IN path IF e.kind = 'checkout' AND e.ts >= t2]) AS t3
    FROM to_cart
),
to_purchase AS (
    SELECT *, list_min([e.ts FOR e IN path IF e.kind = 'purchase' AND e.ts >= t3]) AS t4
    FROM to_checkout
)
SELECT
    session_date, device, count(*) AS session_count, count(t1) AS viewed, count(t2) AS carted,
    count(t3) AS checked_out, count(t4) AS purchased,
    median((epoch_us(t4) - epoch_us(t1)) / 1e6) AS median_seconds
FROM fact_web_sessions
JOIN to_purchase USING (session_id)
GROUP BY ALL
