-- uses: auth_classify
SELECT line_id, timestamp, host, kind, "user", target_user, service, ip, uid, tally
FROM auth_classify
WHERE kind IN ('su_success', 'su_failed', 'pam_auth_failure', 'pam_unknown_user', 'pam_tally')
