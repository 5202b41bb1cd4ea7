-- Each row of the marketing sheet, typed, beside the raw row.
SELECT
    if(regexp_full_match(spend_date, ' *\d{4}-\d\d-\d\d *'), TRY_CAST(spend_date AS DATE), NULL)
        AS spend_date,
    campaign,
    s.value AS channel,
    TRY_CAST(replace(regexp_extract(clicks, '-?[0-9][0-9,]*'), ',', '') AS BIGINT) AS clicks,
    TRY_CAST(
        replace(regexp_extract(spend_amount, '-?[0-9][0-9,]*(\.[0-9]+)?'), ',', '')
        AS DECIMAL(12, 2)
    ) AS spend_amount,
    ingest_date,
    r AS raw
FROM raw_marketing_spend r
LEFT JOIN spellings s ON s.column_name = 'channel'
    AND s.normal_form = lower(trim(regexp_replace(r.channel, '[[:space:]]+', ' ', 'g'), ' '))
