SELECT src_ip, count(*) AS attempts
FROM stored_events
WHERE event_type = 'auth_failure' AND src_ip IS NOT NULL
GROUP BY src_ip
ORDER BY attempts DESC, src_ip
