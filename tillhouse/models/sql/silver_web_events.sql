SELECT *
FROM session_events
ANTI JOIN bot_sessions USING (session_id)
WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM raw_products)
