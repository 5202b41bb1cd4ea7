-- Each row of the price lists, typed, beside the raw row.
SELECT
    product_id,
    supplier_name,
    TRY_CAST(
        replace(regexp_extract(supplier_cost, '-?[0-9][0-9,]*(\.[0-9]+)?'), ',', '')
        AS DECIMAL(12, 2)
    ) AS supplier_cost,
    if(
        regexp_full_match(effective_date, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}'),
        try_strptime(effective_date, ['%Y-%m-%d', '%d/%m/%Y', '%d-%b-%Y'])::DATE,
        NULL
    ) AS effective_date,
    ingest_date,
    r AS raw
FROM raw_supplier_prices r
