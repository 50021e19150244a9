-- uses: auth_classify
SELECT line_id, timestamp, ip
FROM auth_classify
WHERE kind IN (
    'ssh_failed_password', 'ssh_invalid_user', 'ssh_max_attempts',
    'pam_auth_failure', 'sudo_auth_failure', 'su_failed'
)
