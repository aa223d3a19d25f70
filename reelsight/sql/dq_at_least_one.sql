-- Videos none of whose snapshots has a view count.
SELECT external_id, count(*) AS row_count FROM raw_metrics_snapshots GROUP BY 1 HAVING count(view_count) = 0
