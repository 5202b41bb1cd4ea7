SELECT
    count(*) AS fact_rows,
    coalesce(sum(gross_revenue), 0) AS total_gross_revenue,
    (SELECT count(*) FROM dq_log) AS dq_log_rows
FROM fact_sales
