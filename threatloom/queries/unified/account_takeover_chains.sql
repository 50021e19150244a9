-- uses: normalize_linux, normalize_windows, line_headers
WITH logged AS (
    SELECT n.*, h.host AS machine FROM normalize_linux n JOIN line_headers h ON line_id = record_id
    UNION ALL
    SELECT n.*, nullif(w.computer, '')
    FROM normalize_windows n JOIN windows_events w ON row_id = record_id
),
logins AS (
    SELECT l.source, l.record_id, l.timestamp, l.machine, l."user", l.src_ip,
        count(*) AS recent_failures
    FROM logged l
    JOIN logged f ON f.source = l.source AND f.src_ip = l.src_ip
        AND f.timestamp > l.timestamp - INTERVAL 1 HOUR
        AND (f.timestamp, f.record_id) < (l.timestamp, l.record_id)
    WHERE l.event_type = 'auth_success' AND f.event_type IN ('auth_failure', 'brute_force')
        AND l.src_ip NOT IN ('-', '127.0.0.1', '::1')
    GROUP BY ALL
    HAVING count(*) >= 3
),
followed AS (
    SELECT l.*, count(a.record_id) AS actions, max(a.severity) AS max_severity,
        max(a.timestamp) AS last_action_at,
        list(a.event_type ORDER BY a.timestamp, a.record_id) AS types
    FROM logins l
    LEFT JOIN logged a ON a.source = l.source AND a.machine = l.machine AND a."user" = l."user"
        AND a.timestamp < l.timestamp + INTERVAL 1 HOUR
        AND (a.timestamp, a.record_id) > (l.timestamp, l.record_id)
        AND a.event_type IN ('privilege_op', 'process_created', 'account_change', 'scheduled_task',
            'service_install', 'log_cleared')
    GROUP BY ALL
)
SELECT * EXCLUDE types,
    coalesce(array_to_string([t FOR t, i IN types IF list_position(types, t) = i], '>'), '')
        AS chain
FROM followed
