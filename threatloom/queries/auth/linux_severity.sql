-- uses: auth_classify
WITH ratings(event_type, base, kinds) AS (
    VALUES
        ('auth_success', 1, ['ssh_accepted']),
        ('auth_failure', 2, ['pam_unknown_user']),
        ('auth_failure', 3, ['ssh_failed_password', 'ssh_invalid_user']),
        ('auth_failure', 3, ['su_failed', 'pam_auth_failure']),
        ('auth_failure', 4, ['sudo_auth_failure']),
        ('brute_force', 4, ['ssh_max_attempts', 'pam_tally']),
        ('policy_violation', 3, ['ssh_not_allowed']),
        ('connection', 1, ['ssh_disconnected', 'ssh_recv_disconnect']),
        ('session', 1, ['ssh_session', 'sudo_session']),
        ('session', 1, ['logind_new_session', 'logind_removed_session']),
        ('privilege_op', 2, ['sudo_command']),
        ('privilege_op', 3, ['su_success']),
        ('scheduled_task', 1, ['cron_session']),
        ('account_change', 3, ['usermod']),
        ('account_change', 4, ['useradd', 'userdel']),
        ('unknown', 1, ['unknown'])
)
SELECT
    line_id,
    kind,
    (hour(timestamp) NOT BETWEEN 6 AND 21)::INT AS is_night,
    event_type,
    base + if(kind IN ('sudo_command', 'su_success', 'ssh_accepted'), is_night, 0) AS severity
FROM auth_classify JOIN (SELECT event_type, base, unnest(kinds) AS kind FROM ratings) USING (kind)
