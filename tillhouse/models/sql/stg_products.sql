SELECT * EXCLUDE (updated_at)
FROM silver_products
