-- Views gained since the newest snapshot at least 24 hours before each video's latest.
WITH y AS (SELECT external_id, fetched_at, view_count FROM raw_metrics_snapshots WHERE source = 'youtube'),
l AS (SELECT external_id, fetched_at AS lt, view_count AS lv FROM (
        SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY fetched_at DESC, view_count DESC NULLS LAST) AS rn
        FROM y) WHERE rn = 1),
p AS (SELECT external_id, view_count AS pv FROM (
        SELECT y.*, row_number() OVER (PARTITION BY y.external_id
                                       ORDER BY y.fetched_at DESC, y.view_count DESC NULLS LAST) AS rn
        FROM y JOIN l USING (external_id) WHERE y.fetched_at <= l.lt - INTERVAL 24 HOUR) WHERE rn = 1)
SELECT l.external_id,
       CASE WHEN lv IS NULL THEN NULL WHEN p.external_id IS NULL OR pv IS NULL THEN 0 ELSE lv - pv END
         AS delta_views_24h
FROM l LEFT JOIN p USING (external_id)
