-- Every pending finding whose event exists, most urgent first.
SELECT
    row_number() OVER (ORDER BY score NULLS LAST, e.severity DESC NULLS LAST, a.id)::INT AS rank,
    a.id AS anomaly_id, event_id, method, score, rule_name, attack_pattern,
    a.severity AS anomaly_severity,
    timestamp, source, event_type, src_ip, dst_ip, src_port, dst_port, "user", e.severity,
    is_anomaly_hint, hour_of_day, is_night, is_weekend, failed_last_5min, bytes_total,
    duration_sec, raw_event_type, extra
FROM anomalies a JOIN stored_events e ON e.id = a.event_id
WHERE summary IS NULL
