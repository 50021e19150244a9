SELECT
    row_number() OVER (ORDER BY e.severity DESC NULLS LAST, score NULLS LAST, a.id)::INT AS rank,
    a.id, method, score, rule_name, summary, risk_level, attack_pattern, response_action,
    detected_at, timestamp, source, event_type, src_ip, "user", e.severity, bytes_total, extra
FROM anomalies a JOIN stored_events e ON e.id = a.event_id
WHERE summary IS NOT NULL
QUALIFY rank <= 100
