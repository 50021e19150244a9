-- uses: flow_values
SELECT
    row_id,
    trunc(coalesce(fwd_bytes, 0) + coalesce(bwd_bytes, 0))::BIGINT AS bytes_total,
    round_even(coalesce(flow_duration_us, 0) / 1e6 * 100, 0) / 100 AS duration_sec
FROM flow_values
