SELECT
    row_number() OVER (ORDER BY sum(gross_revenue) DESC, product_id)::INT AS revenue_rank,
    product_id, product_name, category, sum(quantity)::BIGINT AS units,
    sum(gross_revenue) AS gross_revenue
FROM billable_sales
LEFT JOIN silver_products USING (product_id)
GROUP BY product_id, product_name, category
QUALIFY revenue_rank <= 10
