SELECT
    city, count(DISTINCT customer_id) AS customer_count, count(DISTINCT order_id) AS order_count,
    sum(gross_revenue) AS gross_revenue, sum(returned) AS returned_revenue, sum(net) AS net_revenue
FROM billable_sales
JOIN dim_customer USING (customer_id)
GROUP BY city
