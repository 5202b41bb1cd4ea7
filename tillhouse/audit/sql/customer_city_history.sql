WITH nights AS (
    SELECT ingest_date, row_number() OVER in_time AS night, lead(ingest_date) OVER in_time AS next
    FROM (SELECT DISTINCT ingest_date FROM raw_customers)
    WINDOW in_time AS (ORDER BY ingest_date)
)
SELECT
    customer_id, min(ingest_date) AS valid_from, last(next ORDER BY night) AS valid_to, city,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, night - row_number() OVER (PARTITION BY customer_id, city ORDER BY night) AS streak
    FROM customer_snapshots
    JOIN nights USING (ingest_date)
)
GROUP BY customer_id, city, streak
