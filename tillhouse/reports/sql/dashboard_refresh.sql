WITH sliced AS (
    SELECT *
    FROM billable_sales
    JOIN silver_products USING (product_id)
    JOIN dim_customer USING (customer_id)
    WHERE category = 'Fashion' AND order_date BETWEEN DATE '2026-06-01' AND DATE '2026-08-31'
)
SELECT visual, label, coalesce(total, 0)::DECIMAL(38, 2) AS total
FROM (
    SELECT 'revenue_by_month', strftime(order_date, '%Y-%m') AS month, sum(gross_revenue)
    FROM sliced GROUP BY month
    UNION ALL (
        SELECT 'top_products', product_id::VARCHAR, sum(gross_revenue) AS revenue
        FROM sliced GROUP BY product_id ORDER BY revenue DESC, sliced.product_id LIMIT 10
    )
    UNION ALL
    SELECT 'revenue_by_city', coalesce(city, '(unknown)'), sum(gross_revenue)
    FROM sliced GROUP BY city
    UNION ALL
    SELECT
        'new_vs_returning', if(order_date = first_order_date, 'new', 'returning') AS kind,
        count(DISTINCT customer_id)
    FROM sliced GROUP BY kind
    UNION ALL
    SELECT
        'web_funnel',
        unnest(['sessions', 'product_view', 'add_to_cart', 'checkout', 'purchase']),
        unnest([
            count(*), sum(reached_product_view), sum(reached_add_to_cart), sum(reached_checkout),
            sum(reached_purchase)
        ])::BIGINT
    FROM fact_web_sessions
    WHERE session_date BETWEEN DATE '2026-06-01' AND DATE '2026-08-31'
) marks(visual, label, total)
