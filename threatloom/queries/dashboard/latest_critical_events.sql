SELECT
    row_number() OVER (ORDER BY timestamp DESC NULLS LAST, id)::INT AS rank,
    id, timestamp, source, event_type, src_ip, "user", severity
FROM stored_events
WHERE severity = 5
QUALIFY rank <= 10
