-- Videos whose non-null view counts are all one value.
SELECT external_id, min(view_count) AS view_count, count(*) AS row_count
FROM raw_metrics_snapshots GROUP BY 1 HAVING count(DISTINCT view_count) = 1
