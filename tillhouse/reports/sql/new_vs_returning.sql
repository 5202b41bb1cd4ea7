SELECT
    strftime(order_date, '%Y-%m') AS year_month,
    if(order_date = first_order_date, 'new', 'returning') AS customer_type,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT order_id) AS order_count,
    sum(gross_revenue) AS gross_revenue
FROM billable_sales
JOIN dim_customer USING (customer_id)
GROUP BY ALL
