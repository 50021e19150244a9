SELECT source, severity, count(*) AS total FROM stored_events GROUP BY ALL
