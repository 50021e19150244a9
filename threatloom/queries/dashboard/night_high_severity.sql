SELECT id, timestamp, source, event_type, "user", extra
FROM stored_events
WHERE is_night = 1 AND severity >= 4
ORDER BY timestamp NULLS LAST, id
