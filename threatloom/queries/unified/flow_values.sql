-- Every flow with its time parsed and its numeric cells as finite doubles.
WITH cast_cells AS (
    SELECT
        row_id,
        CASE
            WHEN regexp_full_match(timestamp, ' *\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d:[0-5]\d *')
                THEN try_strptime(trim(timestamp), '%d/%m/%Y %H:%M:%S')
            WHEN regexp_full_match(
                timestamp,
                ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *'
            ) THEN make_timestamp(epoch_us(try_cast(
                trim(timestamp) || if(regexp_matches(timestamp, '(Z|[+-]..:..) *$'), '', 'Z')
                AS TIMESTAMPTZ
            )))
        END AS timestamp,
        nullif(COLUMNS(['src_ip', 'dst_ip', 'label']), ''),
        protocol AS protocol_cell,
        try_cast(COLUMNS(* EXCLUDE (row_id, timestamp, src_ip, dst_ip, label)) AS DOUBLE)
    FROM network_flows
)
SELECT
    row_id, timestamp, src_ip, dst_ip, label, protocol_cell,
    list_filter(
        [COLUMNS(* EXCLUDE (row_id, timestamp, src_ip, dst_ip, label, protocol_cell))],
        lambda x: isfinite(x)
    )[1] AS '\0'
FROM cast_cells
