WITH tags AS (
    SELECT DISTINCT ON (session_id) session_id, replace(utm_source, '_', ' ') AS channel
    FROM silver_web_events
    WHERE utm_source IS NOT NULL
    ORDER BY event_ts NULLS LAST, event_id
),
tagged AS (
    SELECT
        session_id, customer_id, session_start, reached_purchase,
        coalesce(s.value, 'Direct') AS channel
    FROM fact_web_sessions
    LEFT JOIN tags r USING (session_id)
    LEFT JOIN spellings s ON s.column_name = 'channel'
        AND s.normal_form = lower(trim(regexp_replace(r.channel, '[[:space:]]+', ' ', 'g'), ' '))
)
SELECT *, coalesce(nullif(channel, 'Direct'), (
    SELECT touch.channel FROM tagged touch
    WHERE touch.customer_id = tagged.customer_id AND touch.channel <> 'Direct'
        AND touch.session_start < tagged.session_start
        AND touch.session_start + INTERVAL 168 HOUR >= tagged.session_start
    ORDER BY touch.session_start DESC, touch.session_id LIMIT 1
), 'Direct') AS credited_channel
FROM tagged
