SELECT
    table_name, column_name, raw_value, count(*) AS row_count,
    rank() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC) AS frequency_rank
FROM raw_spellings
GROUP BY table_name, column_name, raw_value
