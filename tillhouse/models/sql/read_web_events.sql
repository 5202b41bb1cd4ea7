-- Each event, typed, beside the text of its time.
SELECT
    j ->> 'event_id' AS event_id,
    j ->> 'session_id' AS session_id,
    TRY_CAST(regexp_extract(j -> 'customer_id', '^-?\d+$') AS BIGINT) AS customer_id,
    lower(trim(regexp_replace(j ->> 'event_type', '[[:space:]]+', ' ', 'g'), ' ')) AS event_type,
    CASE
        WHEN regexp_full_match(ts, '\d+') AND TRY_CAST(ts AS BIGINT) <= 253402300799999
            THEN epoch_ms(ts::BIGINT) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(
            ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}(Z|[+-]\d\d(\d\d)?)'
        ) THEN TRY_CAST(ts AS TIMESTAMPTZ)
    END AS event_ts,
    TRY_CAST(regexp_extract(j -> 'product_id', '^-?\d+$') AS BIGINT) AS product_id,
    TRY_CAST(regexp_extract(j -> 'order_id', '^-?\d+$') AS BIGINT) AS order_id,
    j ->> 'device' AS device,
    j ->> 'user_agent' AS user_agent,
    j ->> 'utm_source' AS utm_source,
    ingest_date,
    ts
FROM (SELECT *, j ->> 'event_ts' AS ts FROM click_lines WHERE j IS NOT NULL)
