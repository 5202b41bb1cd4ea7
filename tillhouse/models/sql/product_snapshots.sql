-- Each night's chosen and cleaned row of each product.
SELECT DISTINCT ON (product_id, ingest_date)
    product_id, trim(regexp_replace(r.product_name, '[[:space:]]+', ' ', 'g'), ' ') AS product_name,
    s.value AS category, unit_price, updated_at, ingest_date
FROM raw_products r
LEFT JOIN spellings s ON s.column_name = 'category'
    AND s.normal_form = lower(trim(regexp_replace(r.category, '[[:space:]]+', ' ', 'g'), ' '))
WHERE product_id IS NOT NULL
ORDER BY updated_at DESC, r.product_name, r.category, unit_price
