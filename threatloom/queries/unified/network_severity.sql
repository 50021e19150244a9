-- uses: flow_labels
SELECT
    row_id,
    nullif(label, '') AS raw_event_type,
    coalesce(category, 'net_unknown') AS event_type,
    coalesce(level, 2) AS severity,
    severity > 2 AS is_anomaly_hint
FROM network_flows LEFT JOIN flow_labels USING (label)
