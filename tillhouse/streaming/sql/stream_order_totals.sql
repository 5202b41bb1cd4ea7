SELECT order_date, status, count(*) AS order_count, sum(order_amount) AS order_amount
FROM stg_orders
GROUP BY ALL
