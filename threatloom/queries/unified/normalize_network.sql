-- uses: flow_values, network_severity, flow_volume, network_failures_5min
SELECT
    row_id AS record_id,
    v.timestamp,
    'network' AS source,
    event_type,
    v.src_ip,
    dst_ip,
    if(src_port = trunc(src_port), try_cast(src_port AS BIGINT), NULL) AS src_port,
    if(dst_port = trunc(dst_port), try_cast(dst_port AS BIGINT), NULL) AS dst_port,
    NULL::VARCHAR AS "user",
    severity,
    is_anomaly_hint,
    coalesce(hour(v.timestamp), 12)::INT AS hour_of_day,
    (hour_of_day NOT BETWEEN 6 AND 21)::INT AS is_night,
    coalesce(isodow(v.timestamp) > 5, false)::INT AS is_weekend,
    failed_last_5min,
    bytes_total,
    duration_sec,
    raw_event_type,
    concat(protocol_cell, ' → ') AS extra
FROM flow_values v
JOIN network_severity USING (row_id)
JOIN flow_volume USING (row_id)
JOIN network_failures_5min USING (row_id)
