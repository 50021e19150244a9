-- uses: auth_classify
SELECT
    line_id, timestamp, host, process, kind, "user", target_user, command,
    hour(timestamp) NOT BETWEEN 6 AND 21 AS is_night
FROM auth_classify
WHERE kind IN ('sudo_command', 'sudo_session', 'su_success', 'su_failed')
ORDER BY timestamp, line_id
