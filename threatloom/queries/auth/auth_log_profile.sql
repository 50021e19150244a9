-- uses: normalize_linux
SELECT
    hour_of_day,
    count(*) AS events,
    count(*) FILTER (event_type = 'auth_failure') AS auth_failures,
    count(*) FILTER (is_night = 1) AS night_events
FROM normalize_linux
GROUP BY ROLLUP (hour_of_day)
