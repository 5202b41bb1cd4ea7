WITH runs AS (
    SELECT ingest_date AS run_date FROM raw_customers
    UNION SELECT ingest_date FROM raw_products
    UNION SELECT ingest_date FROM raw_supplier_prices
    UNION SELECT ingest_date FROM raw_marketing_spend
),
accounts AS (
    SELECT run_date, arg_max(is_test, ingest_date) AS is_test
    FROM runs JOIN customer_snapshots ON ingest_date <= run_date
    GROUP BY run_date, customer_id
),
prices AS (
    SELECT * EXCLUDE (ingest_date), count(*) AS copies
    FROM runs JOIN typed_supplier_prices ON ingest_date <= run_date
    GROUP BY ALL
),
spend AS (
    SELECT * EXCLUDE (ingest_date), count(*) AS copies
    FROM runs JOIN typed_marketing_spend ON ingest_date <= run_date
    GROUP BY ALL
),
counts(run_date, table_name, rule, n) AS (
    SELECT run_date, 'customers', 'test accounts flagged', is_test::INT
    FROM runs LEFT JOIN accounts USING (run_date)
    UNION ALL
    SELECT run_date, 'supplier_price_list', 'exact duplicate rows removed', copies - 1
    FROM runs LEFT JOIN prices USING (run_date)
    UNION ALL
    SELECT run_date, 'supplier_price_list', 'rows for unknown products dropped', (
        copies > 0 AND NOT EXISTS (
            FROM raw_products p WHERE p.product_id = prices.product_id AND ingest_date <= run_date
        )
    )::INT
    FROM runs LEFT JOIN prices USING (run_date)
    UNION ALL
    SELECT run_date, 'marketing_spend', 'exact duplicate rows removed', copies - 1
    FROM runs LEFT JOIN spend USING (run_date)
    UNION ALL
    SELECT run_date, 'marketing_spend', 'blank-spend rows dropped',
        (copies > 0 AND spend_amount IS NULL)::INT
    FROM runs LEFT JOIN spend USING (run_date)
)
SELECT run_date, table_name, rule, coalesce(sum(n), 0)::BIGINT AS rows_affected
FROM counts
GROUP BY ALL
