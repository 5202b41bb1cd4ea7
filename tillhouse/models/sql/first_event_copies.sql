SELECT DISTINCT ON (event_id) *
FROM parsed_web_events
ORDER BY
    ingest_date, session_id NULLS FIRST, customer_id NULLS FIRST, event_type NULLS FIRST,
    event_ts NULLS FIRST, product_id NULLS FIRST, order_id NULLS FIRST, device NULLS FIRST,
    user_agent NULLS FIRST, utm_source NULLS FIRST
