-- All snapshots of the last 30 days (as of 2026-12-01 UTC), and each video's last one per day before that.
SELECT id, source, external_id, fetched_at, view_count, like_count, comment_count FROM (
  SELECT *, fetched_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AS recent,
    row_number() OVER (PARTITION BY source, external_id, CAST(fetched_at AS DATE)
                       ORDER BY view_count IS NULL, fetched_at DESC, view_count DESC NULLS LAST, id) AS rn
  FROM raw_metrics_snapshots)
WHERE recent OR rn = 1
