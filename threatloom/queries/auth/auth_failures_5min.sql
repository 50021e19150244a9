-- uses: auth_classify, failed_attempts
WITH counts AS (
    SELECT a.line_id, count(b.line_id) AS n
    FROM failed_attempts a
    LEFT JOIN failed_attempts b
        ON a.ip = b.ip
        AND b.timestamp > a.timestamp - INTERVAL 5 MINUTE
        AND (b.timestamp, b.line_id) <= (a.timestamp, a.line_id)
    GROUP BY a.line_id
)
SELECT
    line_id, timestamp, kind, ip,
    n IS NOT NULL AS is_failure,
    coalesce(n, 0) AS failed_last_5min,
    failed_last_5min >= 5 AS brute_force_flag
FROM auth_classify LEFT JOIN counts USING (line_id)
