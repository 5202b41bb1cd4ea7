-- Each night's chosen and cleaned row of each customer.
SELECT DISTINCT ON (customer_id, ingest_date)
    customer_id, customer_name, lower(trim(r.email, ' ')) AS email, s.value AS city, signup_date,
    updated_at, ends_with(lower(trim(r.email, ' ')), '@shop-test.example') AS is_test, ingest_date
FROM raw_customers r
LEFT JOIN spellings s ON s.column_name = 'city'
    AND s.normal_form = lower(trim(regexp_replace(r.city, '[[:space:]]+', ' ', 'g'), ' '))
WHERE customer_id IS NOT NULL
ORDER BY updated_at DESC, customer_name, r.email, r.city, signup_date
