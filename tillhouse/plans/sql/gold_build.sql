SELECT
    table_name, row_count, count(passed) AS tests_run, count(*) FILTER (NOT passed) AS tests_failed,
    (SELECT bool_and(passed) FROM gold_tests) AS build_passed
FROM (VALUES
    ('fact_sales', (SELECT count(*) FROM fact_sales)),
    ('fact_web_sessions', (SELECT count(*) FROM fact_web_sessions)),
    ('dim_customer', (SELECT count(*) FROM dim_customer)),
    ('dim_product', (SELECT count(*) FROM dim_product)),
    ('dim_date', (SELECT count(*) FROM dim_date))
) sizes(table_name, row_count)
LEFT JOIN gold_tests USING (table_name)
GROUP BY table_name, row_count
