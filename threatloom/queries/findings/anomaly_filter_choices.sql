WITH shown AS (
    SELECT source, risk_level, method
    FROM anomalies a JOIN stored_events e ON e.id = a.event_id
    WHERE summary IS NOT NULL
)
SELECT "filter", "value", count(*) AS n
FROM (UNPIVOT shown ON source, risk_level, method INTO NAME "filter" VALUE "value")
GROUP BY ALL
