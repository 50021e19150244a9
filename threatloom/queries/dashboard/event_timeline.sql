SELECT
    id, timestamp, source, event_type, src_ip, "user", severity,
    is_night, hour_of_day, bytes_total, failed_last_5min, extra
FROM stored_events
ORDER BY timestamp NULLS LAST, id
