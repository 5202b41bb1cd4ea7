WITH RECURSIVE moves AS (
    SELECT
        lag(product_id) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS src,
        product_id AS dst
    FROM silver_web_events
    WHERE event_type = 'product_view' AND event_ts IS NOT NULL AND product_id IS NOT NULL
    QUALIFY src <> dst
),
pages AS (
    SELECT
        product_id, count(*) OVER () AS n,
        (SELECT count(*) FROM moves WHERE dst = product_id) AS moves_in,
        (SELECT count(*) FROM moves WHERE src = product_id) AS moves_out
    FROM silver_products
),
walk AS (
    SELECT *, 1 / n AS score, 0 AS step FROM pages
    UNION ALL
    SELECT walk.* REPLACE (
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(moves_out = 0, score, 0)) OVER () / n)
            AS score,
        step + 1 AS step
    )
    FROM walk
    LEFT JOIN (
        SELECT dst, sum(score / moves_out) AS received
        FROM moves JOIN walk ON product_id = src
        GROUP BY dst
    ) ON dst = product_id
    WHERE step < 20
)
SELECT product_id, moves_in, moves_out, score
FROM walk
WHERE step = 20
