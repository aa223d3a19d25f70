-- Hours since the latest snapshot of every video, as of 2026-12-01 UTC.
WITH polls AS (
  SELECT external_id, fetched_at FROM raw_metrics_snapshots WHERE source = 'youtube' AND fetched_at <= TIMESTAMP '2026-12-01 00:00:00'
  UNION ALL
  SELECT external_id, NULL FROM raw_content WHERE source = 'youtube' AND fetched_at <= TIMESTAMP '2026-12-01 00:00:00')
SELECT external_id, max(fetched_at) AS last_fetched_at,
  (epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(max(fetched_at))) / 3.6e9 AS hours_since,
  coalesce((epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(max(fetched_at))) / 3.6e9 > 24, true) AS is_stale
FROM polls GROUP BY external_id
