WITH RECURSIVE links AS (
    SELECT src_ip, dst_ip
    FROM stored_events
    WHERE event_type IN ('c2_beacon', 'exfiltration') AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
),
neighbours(ip, other) AS (FROM links UNION SELECT dst_ip, src_ip FROM links),
reachable(ip, other) AS (
    FROM neighbours
    UNION
    SELECT r.ip, n.other FROM reachable r JOIN neighbours n ON n.ip = r.other
),
members AS (SELECT ip, min(other) AS cluster_id FROM reachable GROUP BY ip),
volumes AS (
    SELECT cluster_id, count(*) AS cluster_events FROM links JOIN members ON ip = src_ip GROUP BY 1
)
SELECT ip, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, cluster_events
FROM members JOIN volumes USING (cluster_id)
