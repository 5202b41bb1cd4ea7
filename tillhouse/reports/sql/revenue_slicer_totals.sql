SELECT
    coalesce(month, '(all)') AS year_month, coalesce(kind, '(all)') AS category,
    coalesce(place, '(all)') AS city, sum(gross_revenue) AS gross_revenue, sum(net) AS net_revenue,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT
        billable_sales.*, strftime(order_date, '%Y-%m') AS month,
        coalesce(category, '(unknown)') AS kind, coalesce(city, '(unknown)') AS place
    FROM billable_sales
    LEFT JOIN silver_products USING (product_id)
    LEFT JOIN dim_customer USING (customer_id)
)
GROUP BY CUBE (month, kind, place)
HAVING count(*) > 0
