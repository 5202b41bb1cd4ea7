SELECT
    *,
    lag(rows_affected) OVER (PARTITION BY table_name, rule ORDER BY run_date) AS previous_rows,
    rows_affected / nullif(previous_rows, 0) - 1 AS growth,
    coalesce(2 * rows_affected > 3 * previous_rows, false) AS alert
FROM dq_log
