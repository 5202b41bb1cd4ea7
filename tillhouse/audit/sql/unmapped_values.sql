SELECT
    table_name, column_name, normal_form, count(*) AS row_count,
    count(DISTINCT raw_value) AS spellings, min(ingest_date) AS first_seen
FROM (
    SELECT *, lower(trim(regexp_replace(raw_value, '[[:space:]]+', ' ', 'g'), ' ')) AS normal_form
    FROM raw_spellings
    WHERE raw_value IS NOT NULL AND table_name <> 'raw_supplier_prices'
)
ANTI JOIN spellings USING (column_name, normal_form)
GROUP BY ALL
