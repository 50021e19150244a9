WITH features AS (
    SELECT id, coalesce(
        COLUMNS('^(hour_of_day|is_night|is_weekend|failed_last_5min|severity|bytes_total)$'), 0
    )::DOUBLE AS 'z_\1'
    FROM stored_events
    WHERE severity >= 1
),
scores AS (
    SELECT id, coalesce(
        (COLUMNS('z_.*') - avg(COLUMNS('z_.*')) OVER ())
            / nullif(stddev_pop(COLUMNS('z_.*')) OVER (), 0),
        0
    ) AS '\0'
    FROM features
)
SELECT id, z_hour_of_day, z_is_night, z_is_weekend, z_failed_last_5min, z_severity, z_bytes_total
FROM scores
