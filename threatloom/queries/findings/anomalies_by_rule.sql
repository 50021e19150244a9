SELECT rule_name, count(*) AS hits FROM anomalies GROUP BY rule_name
