-- uses: auth_classify
SELECT line_id, timestamp, host, kind, "user", ip, port, method, reason
FROM auth_classify
WHERE kind IN (
    'ssh_accepted', 'ssh_failed_password', 'ssh_invalid_user', 'ssh_max_attempts', 'ssh_not_allowed'
)
