SELECT
    hour_of_day,
    count(*) FILTER (severity = 1) AS severity_1,
    count(*) FILTER (severity = 2) AS severity_2,
    count(*) FILTER (severity = 3) AS severity_3,
    count(*) FILTER (severity = 4) AS severity_4,
    count(*) FILTER (severity = 5) AS severity_5
FROM stored_events
WHERE hour_of_day IS NOT NULL AND severity BETWEEN 1 AND 5
GROUP BY hour_of_day
