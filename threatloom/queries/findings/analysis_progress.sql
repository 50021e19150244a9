SELECT 'total' AS dimension, NULL::VARCHAR AS value, count(*) AS n FROM anomalies
UNION ALL SELECT 'explained', NULL, count(summary) FROM anomalies
UNION ALL SELECT 'pending', NULL, count(*) - count(summary) FROM anomalies
UNION ALL
SELECT 'risk_level', risk_level, count(*) FROM anomalies WHERE risk_level IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'attack_pattern', attack_pattern, count(*)
FROM anomalies WHERE attack_pattern IS NOT NULL GROUP BY 2
