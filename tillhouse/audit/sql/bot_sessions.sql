SELECT
    session_id, count(*) AS event_count, count(*) FILTER (is_bot) AS bot_events,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
    min(ingest_date) AS first_seen, min(ingest_date) FILTER (is_bot) AS exposed_on
FROM (
    SELECT *, regexp_matches(user_agent, '(?i)bot|crawler|spider|python-requests') AS is_bot
    FROM session_events
)
GROUP BY session_id
HAVING bot_events > 0
