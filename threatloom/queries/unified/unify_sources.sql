-- uses: normalize_linux, normalize_network, normalize_windows
FROM normalize_linux
UNION ALL FROM normalize_network
UNION ALL FROM normalize_windows
ORDER BY timestamp NULLS LAST, source, record_id
