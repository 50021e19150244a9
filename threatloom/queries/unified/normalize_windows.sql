-- uses: windows_values, windows_severity, windows_failures_5min
SELECT
    row_id AS record_id,
    w.timestamp,
    'windows' AS source,
    s.event_type,
    w.source_ip AS src_ip,
    NULL::VARCHAR AS dst_ip,
    port AS src_port,
    NULL::BIGINT AS dst_port,
    "user",
    severity,
    is_anomaly_hint,
    coalesce(hour(w.timestamp), 12)::INT AS hour_of_day,
    (hour_of_day NOT BETWEEN 6 AND 21)::INT AS is_night,
    coalesce(isodow(w.timestamp) > 5, false)::INT AS is_weekend,
    failed_last_5min,
    0::BIGINT AS bytes_total,
    0::DOUBLE AS duration_sec,
    raw_event_type,
    coalesce(process_name, logon_type_name, '') AS extra
FROM windows_values w
JOIN windows_severity s USING (row_id)
JOIN windows_failures_5min USING (row_id)
