-- The 100 videos with the most snapshots (ties by id).
SELECT external_id AS value, count(*) AS row_count FROM raw_metrics_snapshots
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 100
