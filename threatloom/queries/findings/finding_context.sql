SELECT
    a.id AS anomaly_id, a.event_id, e.src_ip, e.timestamp,
    count(c.id) AS related_events,
    count(*) FILTER (c.event_type = 'auth_failure') AS auth_failures,
    count(*) FILTER (c.event_type = 'auth_success') AS logins,
    count(DISTINCT c."user") AS users,
    coalesce(string_agg(DISTINCT c.source, ',' ORDER BY c.source), '') AS sources,
    max(c.severity) AS max_severity,
    min(c.timestamp) AS first_seen
FROM anomalies a
JOIN stored_events e ON e.id = a.event_id
LEFT JOIN stored_events c ON c.src_ip = e.src_ip
    AND c.timestamp <= e.timestamp AND c.timestamp > e.timestamp - INTERVAL 24 HOURS
GROUP BY ALL
