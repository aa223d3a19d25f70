-- Sources whose row counts differ between the raw and snapshot tables.
WITH a AS (SELECT source, count(*) AS n FROM raw_content GROUP BY 1),
     b AS (SELECT source, count(*) AS n FROM raw_metrics_snapshots GROUP BY 1)
SELECT coalesce(a.source, b.source) AS source, coalesce(a.n, 0) AS count_a, coalesce(b.n, 0) AS count_b,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS difference
FROM a FULL JOIN b ON a.source IS NOT DISTINCT FROM b.source
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
