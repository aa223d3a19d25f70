-- Raw-table columns without the payload, prefixed.
SELECT id AS rc_id, source AS rc_source, external_id AS rc_external_id, fetched_at AS rc_fetched_at FROM raw_content
