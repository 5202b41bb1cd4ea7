SELECT *, if(status = 'Returned', gross_revenue, 0) AS returned, gross_revenue - returned AS net
FROM fact_sales
WHERE status <> 'Cancelled'
