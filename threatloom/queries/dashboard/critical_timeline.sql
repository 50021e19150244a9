SELECT id, timestamp, source, event_type, src_ip, "user", extra
FROM stored_events
WHERE severity = 5
ORDER BY timestamp NULLS LAST, id
