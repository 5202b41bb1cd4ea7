-- Each side picks and cleans its own row of every id, and the cleaned rows are compared as text.
WITH marks AS (
    SELECT ingest_date,
           (lag(ingest_date) OVER (ORDER BY ingest_date) + TIME '19:30') AT TIME ZONE 'UTC' AS mark
    FROM (SELECT DISTINCT ingest_date FROM database_rows)),
sides AS (SELECT unnest(['source', 'lake']) AS side),
picked AS (
    (SELECT DISTINCT ON (side, customer_id) side, 'raw_customers' AS table_name,
            customer_id AS row_id, updated_at AS changed_at, 'city' AS conformed, city AS spelling,
            (customer_name, lower(trim(email, ' ')), signup_date)::VARCHAR AS rest
     FROM raw_customers, sides
     WHERE side = 'lake' OR ingest_date = (SELECT max(ingest_date) FROM raw_customers)
     ORDER BY ingest_date DESC, updated_at DESC, customer_name, email, city, signup_date)
    UNION ALL
    (SELECT DISTINCT ON (side, product_id) side, 'raw_products', product_id, updated_at,
            'category', category,
            (trim(regexp_replace(product_name, '[[:space:]]+', ' ', 'g'), ' '), unit_price)::VARCHAR
     FROM raw_products, sides
     WHERE side = 'lake' OR ingest_date = (SELECT max(ingest_date) FROM raw_products)
     ORDER BY ingest_date DESC, updated_at DESC, product_name, category, unit_price)
    UNION ALL
    (SELECT DISTINCT ON (side, order_id) side, 'raw_orders', order_id, updated_at, 'status', status,
            (customer_id, order_amount, created_at, if(order_date = DATE '1900-01-01',
                (created_at AT TIME ZONE 'UTC')::DATE, order_date))::VARCHAR
     FROM raw_orders JOIN marks USING (ingest_date), sides
     WHERE side = 'source' OR mark IS NULL OR updated_at > mark
     ORDER BY updated_at DESC, ingest_date, customer_id, order_date, status, order_amount,
              created_at)
    UNION ALL
    (SELECT DISTINCT ON (side, order_item_id) side, 'raw_order_items', order_item_id, created_at,
            NULL, NULL, (order_id, product_id, quantity, item_price)::VARCHAR
     FROM raw_order_items JOIN marks USING (ingest_date), sides
     WHERE side = 'source' OR mark IS NULL OR created_at > mark
     ORDER BY ingest_date, order_id, product_id, quantity, item_price, created_at)
    UNION ALL
    (SELECT DISTINCT ON (side, payment_id) side, 'raw_payments', payment_id, updated_at,
            'method', method, (order_id, amount, paid_at)::VARCHAR
     FROM raw_payments JOIN marks USING (ingest_date), sides
     WHERE side = 'source' OR mark IS NULL OR updated_at > mark
     ORDER BY updated_at DESC, ingest_date, order_id, amount, method, paid_at)),
cleaned AS (
    SELECT side, table_name, row_id, changed_at, (changed_at, s.value, rest)::VARCHAR AS content
    FROM picked
    LEFT JOIN spellings s ON s.column_name = conformed
        AND s.normal_form = lower(trim(regexp_replace(spelling, '[[:space:]]+', ' ', 'g'), ' '))
    WHERE row_id IS NOT NULL)
SELECT table_name, row_id,
       if(count(*) = 2, 'stale', if(max(side) = 'source', 'missing', 'deleted')) AS finding,
       max(changed_at) FILTER (side = 'source') AS source_changed_at,
       max(changed_at) FILTER (side = 'lake') AS lake_changed_at
FROM cleaned
GROUP BY table_name, row_id
HAVING count(*) = count(DISTINCT content)
