SELECT
    date_trunc('hour', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    event_type,
    count(*) AS line_count,
    count(DISTINCT event_id) AS event_count,
    count(*) FILTER (regexp_matches(user_agent, '(?i)bot|crawler|spider|python-requests')) AS bot_lines
FROM parsed_web_events
WHERE event_ts IS NOT NULL
GROUP BY ALL
