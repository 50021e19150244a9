SELECT
    'source' AS panel, source AS label, NULL::INT AS hour_of_day, count(*) AS n,
    count(*) / (SELECT count(source) FROM stored_events) AS share
FROM stored_events WHERE source IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'hourly', source, hour_of_day, count(*), NULL
FROM stored_events WHERE source IS NOT NULL AND hour_of_day IS NOT NULL GROUP BY 2, 3
UNION ALL (
    SELECT 'event_type', event_type, NULL, count(*), NULL
    FROM stored_events WHERE event_type IS NOT NULL GROUP BY 2 ORDER BY 4 DESC, 2 LIMIT 10
)
UNION ALL (
    SELECT 'attack_pattern', attack_pattern, NULL, count(*), NULL
    FROM anomalies WHERE attack_pattern IS NOT NULL GROUP BY 2 ORDER BY 4 DESC, 2 LIMIT 8
)
