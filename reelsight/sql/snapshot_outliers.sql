-- Snapshots whose hourly view gain is over ten times the median of the up to ten gains before it.
WITH points AS (
  SELECT external_id, fetched_at, max(view_count) AS view_count FROM raw_metrics_snapshots
  WHERE source = 'youtube' AND view_count IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, lag(view_count) OVER w AS previous, view_count - lag(view_count) OVER w AS gain,
    (view_count - lag(view_count) OVER w) / ((epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 3.6e9) AS gain_per_hour
  FROM points WINDOW w AS (PARTITION BY external_id ORDER BY fetched_at)),
earlier AS (
  SELECT *, list_sort(list(gain_per_hour) FILTER (gain_per_hour IS NOT NULL) OVER (
    PARTITION BY external_id ORDER BY fetched_at ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)) AS g
  FROM steps),
usual AS (
  SELECT *, (g[(len(g) + 1) // 2] + g[len(g) // 2 + 1]) / 2 AS usual_per_hour FROM earlier WHERE len(g) >= 3)
SELECT external_id, fetched_at, view_count, gain, gain_per_hour, usual_per_hour FROM usual
WHERE gain > 0 AND 100 * gain > previous AND gain_per_hour > 10 * usual_per_hour
