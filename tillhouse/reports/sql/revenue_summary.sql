SELECT
    coalesce(sum(gross_revenue), 0) AS gross_revenue,
    coalesce(sum(returned), 0) AS returned_revenue,
    coalesce(sum(net), 0) AS net_revenue
FROM billable_sales
WHERE order_date <= DATE '2026-08-31'
