-- The hundred tags carried by the most distinct videos.
WITH t AS (SELECT DISTINCT video_id, unnest(tags) AS tag FROM (@stage_videos@)),
c AS (SELECT tag, count(*) AS videos FROM t WHERE tag IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY videos DESC, tag) AS INTEGER) AS rank, tag, videos
FROM c ORDER BY videos DESC, tag LIMIT 100
