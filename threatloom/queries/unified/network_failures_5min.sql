-- uses: flow_values
WITH attacks AS (FROM flow_values WHERE label IN ('BruteForce-SSH', 'DoS')),
counts AS (
    SELECT a.row_id, count(*) AS n
    FROM attacks a
    JOIN attacks b
        ON a.src_ip = b.src_ip
        AND b.timestamp > a.timestamp - INTERVAL 5 MINUTE
        AND (b.timestamp, b.row_id) <= (a.timestamp, a.row_id)
    GROUP BY a.row_id
)
SELECT row_id, timestamp, src_ip, label, coalesce(n, 0) AS failed_last_5min
FROM flow_values LEFT JOIN counts USING (row_id)
