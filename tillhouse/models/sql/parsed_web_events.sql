SELECT * EXCLUDE (ts)
FROM read_web_events
