-- uses: windows_values
WITH ratings(category, level, codes) AS (
    VALUES
        ('auth_success', 1, [4624]),
        ('auth_failure', 3, [4625, 4776]),
        ('privilege_op', 4, [4648, 4672]),
        ('process_created', 2, [4688]),
        ('scheduled_task', 3, [4698]),
        ('account_change', 5, [4720, 4726]),
        ('account_change', 3, [4756]),
        ('brute_force', 4, [4740]),
        ('session', 1, [4778, 4779]),
        ('service_install', 5, [7045]),
        ('log_cleared', 5, [1102])
)
SELECT
    row_id,
    coalesce(event_id, 0) AS code,
    'EventID_' || code AS raw_event_type,
    coalesce(category, 'win_other') AS event_type,
    coalesce(level, 1) AS severity,
    code IN (1102, 4648, 4672, 4698, 4720, 4726, 4740, 7045) AS is_anomaly_hint
FROM windows_values
LEFT JOIN (SELECT category, level, unnest(codes) AS event_id FROM ratings) USING (event_id)
