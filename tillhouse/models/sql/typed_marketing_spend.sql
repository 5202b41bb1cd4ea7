SELECT * EXCLUDE (raw)
FROM read_marketing_spend
