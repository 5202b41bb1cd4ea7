WITH daily AS (
    SELECT category, date_day, sum(gross_revenue) AS revenue
    FROM billable_sales
    JOIN silver_products USING (product_id)
    JOIN dim_date ON date_day = order_date
    WHERE category IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT category, unnest((
        SELECT generate_series(min(date_day), max(date_day), INTERVAL 1 DAY) FROM daily
    ))::DATE AS date_day
    FROM (SELECT DISTINCT category FROM daily)
)
SELECT
    category, date_day, coalesce(revenue, 0) AS gross_revenue,
    sum(gross_revenue) OVER (PARTITION BY category ORDER BY date_day ROWS 6 PRECEDING)
        AS trailing_7_days,
    sum(gross_revenue) OVER (PARTITION BY category, last_day(date_day) ORDER BY date_day)
        AS month_to_date,
    lag(gross_revenue, 364) OVER (PARTITION BY category ORDER BY date_day) AS year_ago
FROM grid
LEFT JOIN daily USING (category, date_day)
