-- Newest snapshot per source and video; ties by highest views (NULL lowest), then id.
SELECT source, external_id, fetched_at, view_count, like_count, comment_count FROM (
  SELECT *, row_number() OVER (PARTITION BY source, external_id
                               ORDER BY fetched_at DESC, view_count DESC NULLS LAST, id DESC) AS rn
  FROM raw_metrics_snapshots)
WHERE rn = 1
