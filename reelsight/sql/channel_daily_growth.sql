-- Daily views gained per channel from per-video day closes.
WITH y AS (SELECT external_id, fetched_at, view_count, CAST(timezone('UTC', fetched_at) AS DATE) AS day
           FROM raw_metrics_snapshots WHERE source = 'youtube' AND view_count IS NOT NULL),
c AS (SELECT external_id, day, view_count AS close FROM (
        SELECT *, row_number() OVER (PARTITION BY external_id, day ORDER BY fetched_at DESC, view_count DESC) AS rn FROM y)
      WHERE rn = 1),
g AS (SELECT external_id, day, close - lag(close) OVER (PARTITION BY external_id ORDER BY day) AS gain FROM c),
v AS (SELECT external_id, json_extract_string(payload, '$.snippet.channelId') AS channel_id FROM (
        SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY id) AS rn FROM raw_content WHERE source = 'youtube')
      WHERE rn = 1)
SELECT v.channel_id, g.day, CAST(sum(g.gain) AS BIGINT) AS views_gained, count(*) AS videos
FROM g JOIN v USING (external_id)
WHERE g.gain IS NOT NULL AND v.channel_id IS NOT NULL
GROUP BY 1, 2
