SELECT DISTINCT ON (product_id) * EXCLUDE (ingest_date)
FROM product_snapshots
ORDER BY ingest_date DESC
