-- uses: auth_classify, auth_failures_5min, success_after_fail, privilege_escalations
SELECT
    line_id,
    regexp_replace(line, '^\s+|\s+$', '', 'g') AS raw_line,
    h.* EXCLUDE line_id,
    c.* EXCLUDE (line_id, timestamp, host, process, pid),
    hour(h.timestamp)::INT AS hour_of_day,
    hour_of_day NOT BETWEEN 6 AND 21 AS is_night,
    isodow(h.timestamp) > 5 AS is_weekend,
    f.is_failure,
    line_id IN (SELECT line_id FROM privilege_escalations) AS is_privilege_op,
    f.failed_last_5min,
    f.brute_force_flag,
    coalesce(s.success_after_fail, false) AS success_after_fail
FROM line_headers h
JOIN auth_lines USING (line_id)
JOIN auth_classify c USING (line_id)
JOIN auth_failures_5min f USING (line_id)
LEFT JOIN success_after_fail s USING (line_id)
