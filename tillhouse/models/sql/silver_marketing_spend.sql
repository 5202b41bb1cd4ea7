SELECT DISTINCT * EXCLUDE (ingest_date)
FROM typed_marketing_spend
WHERE spend_amount IS NOT NULL
