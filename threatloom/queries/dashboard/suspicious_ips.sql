SELECT
    src_ip,
    count(*) AS total_events,
    max(severity) AS max_severity,
    coalesce(string_agg(DISTINCT source, ',' ORDER BY source), '') AS sources,
    coalesce(string_agg(DISTINCT event_type, ',' ORDER BY event_type), '') AS event_types,
    count(*) FILTER (is_anomaly_hint) AS anomaly_hints
FROM stored_events
WHERE severity >= 3 AND src_ip IS NOT NULL
GROUP BY src_ip
