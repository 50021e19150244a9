-- uses: auth_classify, auth_failures_5min
SELECT f.ip, line_id, f.timestamp, c."user", f.kind, failed_last_5min
FROM auth_failures_5min f JOIN auth_classify c USING (line_id)
WHERE brute_force_flag
QUALIFY row_number() OVER (PARTITION BY f.ip ORDER BY f.timestamp, line_id) = 1
