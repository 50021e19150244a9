SELECT
    a.id, timestamp, source, event_type, src_ip, "user", e.severity,
    score, risk_level, attack_pattern, method
FROM anomalies a JOIN stored_events e ON e.id = a.event_id
WHERE summary IS NOT NULL AND source = 'network' AND risk_level = 'crítico' AND method = 'sql_rule'
ORDER BY e.severity DESC NULLS LAST, score NULLS LAST, a.id
