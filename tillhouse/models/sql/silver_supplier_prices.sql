SELECT DISTINCT * EXCLUDE (ingest_date)
FROM typed_supplier_prices
SEMI JOIN raw_products USING (product_id)
