SELECT
    * REPLACE (coalesce(summary, explanation) AS summary),
    NULL::VARCHAR AS risk_level,
    likely_attack AS attack_pattern,
    recommended_action AS response_action
FROM legacy_anomalies
