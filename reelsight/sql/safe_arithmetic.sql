-- Null-safe counter arithmetic per snapshot.
SELECT id, coalesce(like_count, 0) + coalesce(comment_count, 0) AS interactions,
       coalesce(view_count, 0) - coalesce(like_count, 0) AS views_minus_likes,
       CASE WHEN view_count = 0 THEN NULL ELSE like_count::DOUBLE / view_count::DOUBLE END AS like_share
FROM raw_metrics_snapshots
