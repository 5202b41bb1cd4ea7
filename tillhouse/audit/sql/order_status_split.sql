SELECT status, count(*) AS order_count, rank() OVER (ORDER BY count(*) DESC)::INT AS count_rank
FROM stg_orders
WHERE order_date <= DATE '2026-08-31'
GROUP BY status
