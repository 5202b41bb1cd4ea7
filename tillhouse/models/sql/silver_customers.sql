SELECT DISTINCT ON (customer_id) * EXCLUDE (ingest_date)
FROM customer_snapshots
ORDER BY ingest_date DESC
