SELECT
    id,
    attack IS NOT NULL AS is_rule_anomaly,
    coalesce(attack, 'anomalous_behavior') AS attack_pattern
FROM (
    SELECT id, CASE
        WHEN failed_last_5min >= 5 THEN 'brute_force'
        WHEN event_type = 'c2_beacon' THEN 'c2_beacon'
        WHEN event_type = 'exfiltration' THEN 'data_exfiltration'
        WHEN event_type = 'log_cleared' THEN 'log_tampering'
        WHEN event_type = 'account_change' THEN 'persistence_backdoor'
        WHEN event_type = 'privilege_op' AND is_night <> 0 THEN 'privilege_escalation_night'
    END AS attack
    FROM stored_events
)
