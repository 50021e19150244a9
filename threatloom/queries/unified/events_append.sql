-- uses: unify_sources
SELECT
    (SELECT coalesce(max(id), 0) FROM stored_events)
        + row_number() OVER (ORDER BY timestamp NULLS LAST, source, record_id) AS id,
    * EXCLUDE record_id,
    record_id
FROM unify_sources
