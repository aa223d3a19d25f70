-- UTC days from the first snapshot day up to, not including, the last.
WITH b AS (SELECT min(CAST(timezone('UTC', fetched_at) AS DATE)) AS s, max(CAST(timezone('UTC', fetched_at) AS DATE)) AS e
           FROM raw_metrics_snapshots)
SELECT CAST(d AS DATE) AS date_day FROM (SELECT unnest(generate_series(s::TIMESTAMP, e::TIMESTAMP, INTERVAL 1 DAY)) AS d, e FROM b)
WHERE CAST(d AS DATE) < e
