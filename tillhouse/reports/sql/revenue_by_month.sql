SELECT
    year_month, count(DISTINCT order_id) AS order_count, sum(gross_revenue) AS gross_revenue,
    sum(returned) AS returned_revenue, sum(net) AS net_revenue
FROM billable_sales
LEFT JOIN dim_date ON date_day = order_date
GROUP BY year_month
