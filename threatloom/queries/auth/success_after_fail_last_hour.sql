-- uses: auth_classify, failed_attempts
SELECT
    login.line_id, login.timestamp, login."user", login.ip,
    count(f.line_id) AS recent_failures,
    count(f.line_id) >= 3 AS success_after_fail
FROM auth_classify login
LEFT JOIN failed_attempts f
    ON f.ip = login.ip
    AND f.timestamp > login.timestamp - INTERVAL 1 HOUR
    AND (f.timestamp, f.line_id) < (login.timestamp, login.line_id)
WHERE login.kind = 'ssh_accepted'
GROUP BY ALL
