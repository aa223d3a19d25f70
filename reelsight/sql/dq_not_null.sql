-- Snapshot rows whose view_count is NULL.
SELECT id, external_id, fetched_at FROM raw_metrics_snapshots WHERE view_count IS NULL
