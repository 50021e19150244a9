-- uses: inline_rule_flag
SELECT id, CASE
    WHEN evident.attack_pattern = 'c2_beacon' THEN 'botnet_c2'
    WHEN is_rule_anomaly THEN evident.attack_pattern
    WHEN event_type = 'auth_failure' THEN 'credential_attack'
    WHEN event_type = 'recon' THEN 'reconnaissance'
    WHEN severity >= 4 THEN 'high_severity_event'
    ELSE 'anomalous_behavior'
END AS attack_pattern
FROM stored_events JOIN inline_rule_flag evident USING (id)
