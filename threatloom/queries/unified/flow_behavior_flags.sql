-- uses: flow_values
WITH typed AS (
    SELECT row_id, timestamp, src_ip, dst_ip, try_cast(list_filter(
        [COLUMNS('^(dst_port|flow_duration_us|fwd_bytes|bwd_bytes)$')], lambda x: x = trunc(x)
    )[1] AS BIGINT) AS '\1', label
    FROM flow_values
),
scanning AS (
    SELECT row_id
    FROM typed
    WHERE src_ip IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY count(DISTINCT dst_port) OVER (PARTITION BY src_ip, floor(epoch(timestamp) / 300)) >= 15
        OR count(DISTINCT dst_port)
            OVER (PARTITION BY src_ip, floor((epoch(timestamp) + 150) / 300)) >= 15
)
SELECT *, CASE
    WHEN fwd_bytes >= 1e6 AND fwd_bytes > 0.85 * (fwd_bytes + bwd_bytes) THEN 'exfiltration'
    WHEN flow_duration_us >= 60e6 AND fwd_bytes + bwd_bytes BETWEEN 0 AND 2000 THEN 'c2_beacon'
    WHEN row_id IN (FROM scanning) THEN 'recon'
END AS behavior
FROM typed
