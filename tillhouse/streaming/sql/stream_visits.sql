WITH moments AS (
    SELECT
        session_id, event_ts, count(DISTINCT event_id) AS events,
        list_contains(list(event_type), 'purchase') AS purchased,
        event_ts > lag(event_ts) OVER (PARTITION BY session_id ORDER BY event_ts)
            + INTERVAL 30 MINUTE AS after_pause
    FROM parsed_web_events
    WHERE event_ts IS NOT NULL AND trim(session_id, ' ') <> ''
    GROUP BY session_id, event_ts
)
SELECT
    session_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end,
    sum(events)::BIGINT AS event_count, bool_or(purchased) AS purchased
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY session_id ORDER BY event_ts) AS visit
    FROM moments
)
GROUP BY session_id, visit
