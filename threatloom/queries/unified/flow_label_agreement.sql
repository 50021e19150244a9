-- uses: flow_behavior_flags, network_severity
SELECT event_type AS labelled_as, behavior, count(*) AS flows
FROM flow_behavior_flags JOIN network_severity USING (row_id)
GROUP BY ALL
