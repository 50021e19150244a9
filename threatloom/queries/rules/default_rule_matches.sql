WITH spread AS (
    SELECT src_ip FROM stored_events
    WHERE severity >= 3 GROUP BY 1 HAVING count(DISTINCT source) > 1
),
tested AS (
    SELECT id AS event_id, source, src_ip, unnest([
        {
            rule_name: 'brute_force_ssh',
            rule_severity: 4,
            fits: event_type IN ('auth_failure', 'brute_force')
                AND failed_last_5min >= 5 AND src_ip IS NOT NULL
        },
        ('night_privilege_op', 4, event_type = 'privilege_op' AND is_night = 1),
        ('audit_log_cleared', 5, event_type = 'log_cleared'),
        (
            'new_account_created', 5,
            event_type = 'account_change' AND raw_event_type IN ('useradd', 'EventID_4720')
        ),
        ('c2_beacon', 5, event_type = 'c2_beacon'),
        ('data_exfiltration', 5, event_type = 'exfiltration'),
        ('cross_source_ip', 5, severity >= 3 AND src_ip IN (FROM spread))
    ], max_depth := 2)
    FROM stored_events
)
SELECT event_id, rule_name, rule_severity, source, src_ip FROM tested WHERE fits
