-- Snapshot counters as (field, text value) rows.
SELECT id, external_id, fetched_at, 'view_count' AS field_name, CAST(view_count AS VARCHAR) AS value FROM raw_metrics_snapshots
UNION ALL
SELECT id, external_id, fetched_at, 'like_count', CAST(like_count AS VARCHAR) FROM raw_metrics_snapshots
UNION ALL
SELECT id, external_id, fetched_at, 'comment_count', CAST(comment_count AS VARCHAR) FROM raw_metrics_snapshots
