SELECT DISTINCT ON (product_id) *
FROM silver_supplier_prices
ORDER BY effective_date DESC NULLS LAST, supplier_cost NULLS LAST, supplier_name NULLS LAST
