SELECT
    count(*) AS total_events,
    (SELECT count(*) FROM anomalies) AS total_anomalies,
    100 * (SELECT count(*) FROM anomalies) / greatest(count(*), 1) AS anomaly_pct,
    count(*) FILTER (severity = 5) AS critical_events,
    count(DISTINCT src_ip) AS unique_ips,
    (
        SELECT count(DISTINCT attack_pattern)
        FROM anomalies WHERE attack_pattern <> 'anomalous_behavior'
    ) AS attack_types
FROM stored_events
