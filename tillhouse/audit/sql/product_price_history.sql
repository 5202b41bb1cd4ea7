WITH nights AS (
    SELECT ingest_date, row_number() OVER in_time AS night, lead(ingest_date) OVER in_time AS next
    FROM (SELECT DISTINCT ingest_date FROM raw_products)
    WINDOW in_time AS (ORDER BY ingest_date)
)
SELECT
    product_id, min(ingest_date) AS valid_from, last(next ORDER BY night) AS valid_to, unit_price,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, night - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY night) AS streak
    FROM product_snapshots
    JOIN nights USING (ingest_date)
)
GROUP BY product_id, unit_price, streak
