-- Consecutive distinct snapshot times of a video more than 24 hours apart.
WITH t AS (SELECT DISTINCT external_id, fetched_at FROM raw_metrics_snapshots WHERE source = 'youtube'),
w AS (SELECT external_id, lag(fetched_at) OVER (PARTITION BY external_id ORDER BY fetched_at) AS gap_start,
             fetched_at AS gap_end FROM t)
SELECT external_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start))::DOUBLE / 3600000000.0 AS gap_hours
FROM w WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start))::DOUBLE / 3600000000.0 > 24
