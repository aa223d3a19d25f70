-- Raw table and snapshots unioned by column name with a lineage column.
SELECT 'raw_content' AS _dbt_source_relation, id, source, external_id, fetched_at, payload,
       NULL::BIGINT AS view_count, NULL::BIGINT AS like_count, NULL::BIGINT AS comment_count
FROM raw_content
UNION ALL
SELECT 'raw_metrics_snapshots', id, source, external_id, fetched_at, NULL::VARCHAR, view_count, like_count, comment_count
FROM raw_metrics_snapshots
