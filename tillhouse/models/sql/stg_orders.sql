SELECT * EXCLUDE (created_at, updated_at)
FROM silver_orders
WHERE customer_id IN (SELECT customer_id FROM silver_customers WHERE NOT is_test)
