WITH arrivals AS (
    SELECT table_name, ingest_date, true AS is_news FROM database_rows
    UNION ALL
    SELECT 'raw_supplier_prices', ingest_date, ingest_date = min(ingest_date) OVER (
        PARTITION BY product_id, supplier_name, supplier_cost, effective_date)
    FROM raw_supplier_prices
    UNION ALL
    SELECT 'raw_marketing_spend', ingest_date, ingest_date = min(ingest_date) OVER (
        PARTITION BY spend_date, campaign, channel, clicks, spend_amount)
    FROM raw_marketing_spend
    UNION ALL SELECT 'raw_clickstream', ingest_date, true FROM raw_clickstream
),
batches AS (
    SELECT table_name, ingest_date, count(*) AS n, bool_or(is_news) AS has_news
    FROM arrivals GROUP BY ALL
),
runs AS (
    SELECT unnest((SELECT list(DISTINCT table_name) FROM profile_bronze)) AS table_name, run_date
    FROM (SELECT unnest(generate_series(min(ingest_date), DATE '2026-09-06', INTERVAL 1 DAY))::DATE
          AS run_date FROM batches)
)
SELECT
    runs.table_name,
    run_date,
    coalesce(max(n) FILTER (ingest_date = run_date), 0) AS batch_rows,
    arg_max(n, ingest_date) FILTER (ingest_date < run_date) AS previous_batch_rows,
    max(ingest_date) FILTER (has_news) AS latest_batch,
    (run_date - latest_batch)::INT AS days_stale
FROM runs
LEFT JOIN batches ON batches.table_name = runs.table_name AND ingest_date <= run_date
GROUP BY runs.table_name, run_date
