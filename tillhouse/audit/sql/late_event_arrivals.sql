WITH runs AS (
    SELECT
        ingest_date,
        (lag(ingest_date) OVER (ORDER BY ingest_date) + TIME '19:30') AT TIME ZONE 'UTC' AS cut
    FROM raw_clickstream
    GROUP BY ingest_date
)
SELECT
    ingest_date, event_date, (ingest_date - event_date)::INT AS lag_days, count(*) AS event_count,
    count(DISTINCT session_id) AS session_count, count(*) FILTER (event_ts <= cut) AS late_events
FROM (SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date FROM silver_web_events)
JOIN runs USING (ingest_date)
GROUP BY ingest_date, event_date
