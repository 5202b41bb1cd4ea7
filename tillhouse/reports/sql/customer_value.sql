SELECT
    customer_id,
    (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
    count(DISTINCT order_id) AS order_count,
    sum(gross_revenue) AS gross_revenue,
    sum(net) AS net_revenue,
    rank() OVER (ORDER BY sum(net) DESC) AS revenue_rank,
    (1 + 10 * (revenue_rank - 1) // count(*) OVER ())::INT AS revenue_decile
FROM billable_sales
GROUP BY customer_id
