SELECT
    *,
    CASE
        WHEN event_id NOT IN (SELECT event_id FROM session_events) THEN 'blank_session'
        WHEN session_id IN (SELECT session_id FROM bot_sessions) THEN 'bot_session'
        ELSE 'unknown_product'
    END AS drop_reason
FROM first_event_copies
ANTI JOIN silver_web_events USING (event_id)
