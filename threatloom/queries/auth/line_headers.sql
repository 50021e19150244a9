-- Here and in the statements built on this one, \s covers ASCII white space only.
WITH parts AS (
    SELECT line_id, unnest(regexp_extract(
        line,
        '^\s*([A-Za-z]{3})\s+(\d{1,2})\s+((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s+(\S+)\s+'
            || '([\pL0-9_.@-]+)(?:\[(\d+)\])?:\s+(.*\S)\s*$',
        ['mon', 'dom', 'clock', 'host', 'process', 'pid', 'message']
    ))
    FROM auth_lines
)
SELECT
    line_id,
    try_strptime(concat_ws(' ', '2024', mon, dom, clock), '%Y %b %d %H:%M:%S') AS timestamp,
    host,
    process,
    try_cast(pid AS BIGINT) AS pid,
    message
FROM parts
WHERE timestamp IS NOT NULL
