SELECT *, failures = 0 AS passed
FROM (VALUES
    ('fact_sales', 'order_item_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fact_sales GROUP BY order_item_id HAVING count(*) > 1))),
    ('fact_sales', 'order_item_id', 'not_null',
        (SELECT count(*) - count(order_item_id) FROM fact_sales)),
    ('fact_sales', 'customer_id', 'relationships',
        (SELECT count(customer_id) FROM fact_sales ANTI JOIN dim_customer USING (customer_id))),
    ('fact_sales', 'product_id', 'relationships',
        (SELECT count(product_id) FROM fact_sales ANTI JOIN dim_product USING (product_id))),
    ('fact_sales', 'order_date', 'relationships',
        (SELECT count(order_date) FROM fact_sales ANTI JOIN dim_date ON order_date = date_day)),
    ('fact_sales', 'status', 'accepted_values',
        (SELECT count(*) FROM fact_sales
         ANTI JOIN spellings ON column_name = 'status' AND value = status)),
    ('fact_web_sessions', 'session_id', 'unique',
        (SELECT count(*)
         FROM (SELECT 1 FROM fact_web_sessions GROUP BY session_id HAVING count(*) > 1))),
    ('fact_web_sessions', 'session_id', 'not_null',
        (SELECT count(*) - count(session_id) FROM fact_web_sessions))
) tests(table_name, column_name, test_name, failures)
