SELECT 'total_events' AS metric, NULL::VARCHAR AS label, count(*) AS n FROM stored_events
UNION ALL SELECT 'critical_events', NULL, count(*) FROM stored_events WHERE severity = 5
UNION ALL SELECT 'anomalies_found', NULL, count(*) FROM anomalies
UNION ALL SELECT 'by_source', source, count(*) FROM stored_events GROUP BY 2
UNION ALL SELECT 'by_severity', severity::VARCHAR, count(*) FROM stored_events GROUP BY 2
