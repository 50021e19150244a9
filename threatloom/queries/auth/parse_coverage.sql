-- uses: line_headers
SELECT
    log_file,
    count(*) AS lines_read,
    count(timestamp) AS lines_parsed,
    lines_read - lines_parsed AS lines_skipped,
    100 * lines_skipped / lines_read AS skipped_pct
FROM auth_lines LEFT JOIN line_headers USING (line_id)
GROUP BY log_file
