SELECT
    src_ip,
    count(DISTINCT source)::INT AS n_sources,
    string_agg(DISTINCT source, ',' ORDER BY source) AS sources,
    max(severity) AS max_severity
FROM stored_events
WHERE severity >= 3 AND src_ip IS NOT NULL
GROUP BY src_ip
HAVING n_sources > 1
