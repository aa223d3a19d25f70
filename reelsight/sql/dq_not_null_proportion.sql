-- Sources whose share of non-null like counts is outside [0.99, 1].
SELECT source, count(like_count)::DOUBLE / count(*) AS not_null_proportion
FROM raw_metrics_snapshots GROUP BY 1
HAVING count(like_count)::DOUBLE / count(*) < 0.99 OR count(like_count)::DOUBLE / count(*) > 1
