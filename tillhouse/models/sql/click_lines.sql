-- Each line, with its JSON if it is an object that has an event id.
SELECT *, CASE WHEN json_valid(value) THEN if((value ->> '$.event_id') IS NULL, NULL, value) END AS j
FROM raw_clickstream
