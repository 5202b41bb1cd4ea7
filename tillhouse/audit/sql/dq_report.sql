SELECT
    table_name, rule, coalesce(sum(rows_affected), 0)::BIGINT AS rows_affected, count(*) AS runs,
    arg_max(rows_affected, run_date) AS latest_rows_affected
FROM dq_log
GROUP BY ALL
