-- uses: auth_classify, failed_attempts
SELECT *, ip_failures >= 3 AS success_after_fail
FROM (
    SELECT
        line_id, timestamp, "user", ip,
        (SELECT count(*) FROM failed_attempts f WHERE f.ip = login.ip) AS ip_failures
    FROM auth_classify login
    WHERE kind = 'ssh_accepted'
)
