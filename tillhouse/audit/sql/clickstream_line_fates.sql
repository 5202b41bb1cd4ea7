WITH firsts AS (
    SELECT
        ingest_date, event_ts,
        CASE
            WHEN event_id IN (SELECT event_id FROM silver_web_events) THEN 'kept'
            WHEN event_id NOT IN (SELECT event_id FROM session_events) THEN 'blank'
            WHEN session_id IN (SELECT session_id FROM bot_sessions) THEN 'bot'
            ELSE 'unknown product'
        END AS fate
    FROM first_event_copies
)
SELECT
    ingest_date, line_count, quarantined, line_count - quarantined - count(fate) AS duplicate,
    count(*) FILTER (fate = 'blank') AS blank_session,
    count(*) FILTER (fate = 'bot') AS bot_session,
    count(*) FILTER (fate = 'unknown product') AS unknown_product,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'kept' AND event_ts IS NULL) AS kept_without_time
FROM (
    SELECT ingest_date, count(*) AS line_count, count(*) - count(j) AS quarantined
    FROM click_lines
    GROUP BY ALL
)
LEFT JOIN firsts USING (ingest_date)
GROUP BY ingest_date, line_count, quarantined
