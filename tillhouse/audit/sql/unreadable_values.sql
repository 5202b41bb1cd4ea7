WITH readings AS (
    SELECT 'raw_supplier_prices' AS table_name, ingest_date, unnest([
        {'column_name': 'supplier_cost', 'text': raw.supplier_cost, 'lost': supplier_cost IS NULL},
        ('effective_date', raw.effective_date, effective_date IS NULL)
    ], recursive := true)
    FROM read_supplier_prices
    UNION ALL
    SELECT 'raw_marketing_spend', ingest_date, unnest([
        {'column_name': 'spend_date', 'text': raw.spend_date, 'lost': spend_date IS NULL},
        ('clicks', raw.clicks, clicks IS NULL),
        ('spend_amount', raw.spend_amount, spend_amount IS NULL)
    ], recursive := true)
    FROM read_marketing_spend
    UNION ALL
    SELECT 'raw_clickstream', ingest_date, 'event_ts', ts, event_ts IS NULL FROM read_web_events
)
SELECT
    table_name, column_name, ingest_date, count(*) AS filled, count(*) FILTER (lost) AS unreadable,
    min(text) FILTER (lost) AS example
FROM readings
WHERE trim(text, ' ') <> ''
GROUP BY ALL
