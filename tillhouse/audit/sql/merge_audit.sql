WITH deliveries AS (
    SELECT table_name, id, ingest_date AS run_date, count(*) AS copies, max(updated_at) AS version
    FROM database_rows
    GROUP BY ALL
),
judged AS (
    SELECT d.*, count(e.id) = 0 AS is_new, coalesce(d.version > max(e.version), false) AS is_newer
    FROM deliveries d
    LEFT JOIN deliveries e
        ON e.table_name = d.table_name AND e.id = d.id AND e.run_date < d.run_date
    GROUP BY d.table_name, d.id, d.run_date, d.copies, d.version
)
SELECT
    table_name, run_date,
    coalesce(sum(copies), 0)::BIGINT AS batch_rows,
    coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_id_rows,
    batch_rows - null_id_rows - count(id) AS superseded_rows,
    count(id) FILTER (is_new) AS inserted,
    count(id) FILTER (is_newer) AS updated,
    count(id) - inserted - updated AS ignored,
    sum(inserted) OVER (PARTITION BY table_name ORDER BY run_date)::BIGINT AS rows_after
FROM (
    SELECT DISTINCT unnest(['raw_orders', 'raw_payments', 'raw_order_items']) AS table_name, run_date
    FROM deliveries
)
LEFT JOIN judged USING (table_name, run_date)
GROUP BY table_name, run_date
