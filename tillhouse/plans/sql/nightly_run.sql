SELECT 'bronze' AS layer, table_name, metric_value AS row_count, 0::BIGINT AS tests_failed
FROM profile_bronze
WHERE metric = 'rows'
UNION ALL
SELECT 'silver', table_name, row_count, 0 FROM silver_totals
UNION ALL
SELECT 'gold', table_name, row_count, tests_failed FROM gold_build
