-- uses: auth_classify
SELECT line_id, timestamp, host, kind, "user", target_user, tty, pwd, command, action, ruser
FROM auth_classify
WHERE kind IN ('sudo_command', 'sudo_auth_failure', 'sudo_session')
