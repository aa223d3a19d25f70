-- Snapshots with more likes than views.
SELECT id, like_count, view_count FROM raw_metrics_snapshots WHERE NOT (like_count <= view_count)
