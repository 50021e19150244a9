-- uses: auth_classify
SELECT line_id, timestamp, host, kind, "user", action, session_id
FROM auth_classify
WHERE kind IN ('cron_session', 'logind_new_session', 'logind_removed_session')
