-- (source, video, time) combinations stored more than once.
SELECT source, external_id, fetched_at, count(*) AS n_records
FROM raw_metrics_snapshots GROUP BY 1, 2, 3 HAVING count(*) > 1
