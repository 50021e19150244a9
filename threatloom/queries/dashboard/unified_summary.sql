WITH metrics(metric, label, n) AS (
    SELECT 'total_events', NULL::VARCHAR, count(*) FROM stored_events
    UNION ALL SELECT 'anomaly_hints', NULL, count(*) FROM stored_events WHERE is_anomaly_hint
    UNION ALL SELECT 'critical_events', NULL, count(*) FROM stored_events WHERE severity = 5
    UNION ALL SELECT 'night_events', NULL, count(*) FROM stored_events WHERE is_night = 1
    UNION ALL SELECT 'unique_src_ips', NULL, count(DISTINCT src_ip) FROM stored_events
    UNION ALL
    SELECT 'source', source, count(*) FROM stored_events WHERE source IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'severity', severity::VARCHAR, count(*)
    FROM stored_events WHERE severity IS NOT NULL GROUP BY 2
    UNION ALL (
        SELECT 'event_type', event_type, count(*)
        FROM stored_events WHERE event_type IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10
    )
)
SELECT
    *,
    (SELECT min(timestamp) FROM stored_events) AS first_event,
    (SELECT max(timestamp) FROM stored_events) AS last_event
FROM metrics
