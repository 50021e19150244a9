SELECT
    src_ip,
    string_agg(DISTINCT source, ', ' ORDER BY source) AS sources,
    count(DISTINCT source)::INT AS n_sources
FROM stored_events
WHERE src_ip IS NOT NULL
GROUP BY src_ip
HAVING n_sources > 1
