WITH cells AS (SELECT row_id, nullif(COLUMNS(* EXCLUDE row_id), '') FROM windows_events)
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(
            timestamp,
            ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *'
        ) THEN make_timestamp(epoch_us(try_cast(
            trim(timestamp) || if(regexp_matches(timestamp, '(Z|[+-]..:..) *$'), '', 'Z')
            AS TIMESTAMPTZ
        )))
    END AS timestamp,
    try_cast(trunc(try_cast(event_id AS DOUBLE)) AS BIGINT) AS event_id,
    if(try_cast(port AS DOUBLE) = try_cast(port AS BIGINT), try_cast(port AS BIGINT), NULL) AS port
)
FROM cells
