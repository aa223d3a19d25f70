-- Ten equal-width view-count bins over [0, 1,000,000).
SELECT id, CASE WHEN view_count IS NULL THEN NULL
                WHEN view_count < 0 THEN 0
                WHEN view_count >= 1000000 THEN 11
                ELSE CAST(floor(view_count * 10 / 1000000) AS INTEGER) + 1 END AS bucket
FROM raw_metrics_snapshots
