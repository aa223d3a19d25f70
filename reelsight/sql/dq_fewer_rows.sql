-- Sources where the raw table is not strictly smaller than the snapshot table.
WITH a AS (SELECT source, count(*) AS n FROM raw_content GROUP BY 1),
     b AS (SELECT source, count(*) AS n FROM raw_metrics_snapshots GROUP BY 1),
     p AS (SELECT coalesce(a.source, b.source) AS source, coalesce(a.n, 0) AS ca, coalesce(b.n, 0) AS cb
           FROM a FULL JOIN b ON a.source IS NOT DISTINCT FROM b.source)
SELECT source, CASE WHEN ca = cb THEN 1 ELSE ca - cb END AS row_difference FROM p WHERE ca >= cb
