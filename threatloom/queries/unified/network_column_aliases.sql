-- uses: flow_labels
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"{2})*"?|[^,]*)', 1),
        lambda c: if(c LIKE '"%', regexp_replace(c[2:], '"("?)', '\1', 'g'), c)
    ) AS cells
    FROM flow_export_lines
),
places AS (
    SELECT
        file_name,
        field,
        list_filter(
            list_transform(headings, lambda h: list_position(cells, h)), lambda p: p > 0
        )[1] AS place
    FROM (
        SELECT file_name, cells, unnest([
            {field: 'moment', headings: ['timestamp']},
            ('src_ip', ['src_ip', ' Source IP', 'Source IP']),
            ('dst_ip', ['dst_ip', ' Destination IP', 'Destination IP']),
            ('src_port', ['src_port', ' Source Port', 'Source Port']),
            ('dst_port', ['dst_port', ' Destination Port', 'Destination Port']),
            ('protocol', ['protocol_name', 'protocol']),
            ('service', ['dst_service']),
            ('duration', ['flow_duration_us']),
            ('bytes', ['fwd_bytes']),
            ('bytes', ['bwd_bytes']),
            ('label', ['label'])
        ], max_depth := 2)
        FROM split
        WHERE line_no = 1
    )
),
fields AS (
    SELECT
        line_id, file_name, field,
        if(place IS NULL AND field = 'label', 'unknown', nullif(cells[place], '')) AS cell,
        if(isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS number,
        if(number = trunc(number), try_cast(number AS BIGINT), NULL) AS whole
    FROM split JOIN places USING (file_name)
    WHERE line_no <> 1 AND regexp_matches(line, '\S')
),
records AS (
    SELECT
        line_id,
        file_name,
        try_strptime(
            trim(max(cell) FILTER (field = 'moment')),
            ['%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ']
        ) AS timestamp,
        max(cell) FILTER (field = 'src_ip') AS src_ip,
        max(cell) FILTER (field = 'dst_ip') AS dst_ip,
        max(whole) FILTER (field = 'src_port') AS src_port,
        max(whole) FILTER (field = 'dst_port') AS dst_port,
        max(cell) FILTER (field = 'label') AS label,
        coalesce(sum(number) FILTER (field = 'bytes'), 0) AS bytes,
        coalesce(max(number) FILTER (field = 'duration'), 0) AS duration,
        max(cell) FILTER (field = 'protocol') AS protocol,
        max(cell) FILTER (field = 'service') AS service
    FROM fields
    GROUP BY line_id, file_name
)
SELECT
    line_id, file_name, timestamp, src_ip, dst_ip, src_port, dst_port,
    coalesce(category, 'net_unknown') AS event_type,
    coalesce(level, 2) AS severity,
    label AS raw_event_type,
    trunc(bytes)::BIGINT AS bytes_total,
    round_even(duration / 1e6 * 100, 0) / 100 AS duration_sec,
    concat(protocol, ' → ', service) AS extra
FROM records LEFT JOIN flow_labels USING (label)
