SELECT *
FROM first_event_copies
WHERE trim(session_id, ' ') <> ''
