-- uses: auth_classify
SELECT line_id, timestamp, host, pid, kind, "user", ip, port, code, reason, action
FROM auth_classify
WHERE kind IN ('ssh_disconnected', 'ssh_recv_disconnect', 'ssh_session')
