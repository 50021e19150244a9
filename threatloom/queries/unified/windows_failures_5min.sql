-- uses: windows_values
WITH failures AS (FROM windows_values WHERE event_id IN (4625, 4740)),
counts AS (
    SELECT a.row_id, count(*) AS n
    FROM failures a
    JOIN failures b
        ON a.source_ip = b.source_ip
        AND b.timestamp > a.timestamp - INTERVAL 5 MINUTE
        AND (b.timestamp, b.row_id) <= (a.timestamp, a.row_id)
    GROUP BY a.row_id
)
SELECT row_id, timestamp, event_id, source_ip, coalesce(n, 0) AS failed_last_5min
FROM windows_values LEFT JOIN counts USING (row_id)
