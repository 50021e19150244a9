SELECT
    row_number() OVER (ORDER BY max(severity) DESC, count(*) DESC, src_ip)::INT AS rank,
    src_ip, count(*) AS events, max(severity) AS max_severity
FROM stored_events
WHERE severity >= 3 AND src_ip IS NOT NULL
GROUP BY src_ip
QUALIFY rank <= 10
