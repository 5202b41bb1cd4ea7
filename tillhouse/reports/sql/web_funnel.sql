SELECT
    *,
    session_count / nullif(first(session_count) OVER in_order, 0) AS share_of_all,
    session_count / nullif(lag(session_count) OVER in_order, 0) AS share_of_previous
FROM (
    SELECT
        unnest([0, 1, 2, 3, 4]) AS stage_number,
        unnest(['sessions', 'product_view', 'add_to_cart', 'checkout', 'purchase']) AS stage,
        coalesce(unnest([
            count(*), sum(reached_product_view), sum(reached_add_to_cart), sum(reached_checkout),
            sum(reached_purchase)
        ]), 0)::BIGINT AS session_count
    FROM fact_web_sessions
)
WINDOW in_order AS (ORDER BY stage_number)
