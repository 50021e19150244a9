-- uses: auth_log_features, linux_severity
SELECT
    line_id AS record_id,
    timestamp,
    'linux' AS source,
    event_type,
    ip AS src_ip,
    NULL::VARCHAR AS dst_ip,
    port AS src_port,
    NULL::BIGINT AS dst_port,
    "user",
    severity,
    brute_force_flag OR f.success_after_fail
        OR f.kind IN ('useradd', 'userdel', 'sudo_auth_failure') AS is_anomaly_hint,
    hour_of_day,
    s.is_night,
    is_weekend::INT AS is_weekend,
    failed_last_5min,
    0::BIGINT AS bytes_total,
    0::DOUBLE AS duration_sec,
    f.kind AS raw_event_type,
    command AS extra
FROM auth_log_features f JOIN linux_severity s USING (line_id)
