-- Gap-free daily view series per video through 2026-11-30.
WITH y AS (SELECT external_id, fetched_at, view_count, CAST(timezone('UTC', fetched_at) AS DATE) AS day
           FROM raw_metrics_snapshots WHERE source = 'youtube' AND view_count IS NOT NULL),
c AS (SELECT external_id, day, view_count AS close FROM (
        SELECT *, row_number() OVER (PARTITION BY external_id, day ORDER BY fetched_at DESC, view_count DESC) AS rn FROM y)
      WHERE rn = 1),
n AS (SELECT external_id, day, count(*) AS snapshots FROM y GROUP BY 1, 2),
f AS (SELECT external_id, min(day) AS first_day FROM y GROUP BY 1 HAVING min(day) <= DATE '2026-11-30'),
s AS (SELECT external_id, CAST(unnest(generate_series(first_day::TIMESTAMP, TIMESTAMP '2026-11-30', INTERVAL 1 DAY)) AS DATE) AS day FROM f)
SELECT s.external_id, s.day,
       last_value(c.close IGNORE NULLS) OVER (PARTITION BY s.external_id ORDER BY s.day
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS views,
       coalesce(n.snapshots, 0) AS snapshots
FROM s LEFT JOIN c USING (external_id, day) LEFT JOIN n USING (external_id, day)
