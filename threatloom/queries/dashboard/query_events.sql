SELECT
    id, timestamp, source, event_type, src_ip, dst_ip, src_port, dst_port, "user", severity,
    is_anomaly_hint, hour_of_day, is_night, is_weekend, failed_last_5min, bytes_total,
    duration_sec, raw_event_type, extra, inserted_at
FROM stored_events
WHERE severity >= 3 AND source = 'linux' AND event_type = 'auth_failure'
ORDER BY timestamp DESC NULLS LAST, id
LIMIT 1000
