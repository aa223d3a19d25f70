-- Video ids present in only one of the raw lake and the raw table.
WITH lake AS (
  SELECT CASE WHEN json_type(body, '$.id') = 'OBJECT' THEN coalesce(json_extract_string(body, '$.id.videoId'), '')
              ELSE coalesce(json_extract_string(body, '$.id'), '') END AS video_id
  FROM lake_objects
  WHERE (starts_with(key, 'raw/youtube/') OR starts_with(key, 'archive/raw/youtube/'))
    AND json_valid(body) AND json_type(body) = 'OBJECT'),
l AS (SELECT video_id, count(*) AS n FROM lake WHERE video_id <> '' GROUP BY 1),
t AS (SELECT DISTINCT external_id AS video_id FROM raw_content WHERE source = 'youtube' AND external_id <> '')
SELECT coalesce(l.video_id, t.video_id) AS video_id,
       CASE WHEN t.video_id IS NULL THEN 'lake_only' ELSE 'table_only' END AS side,
       coalesce(l.n, 0) AS lake_objects
FROM l FULL JOIN t ON l.video_id = t.video_id
WHERE l.video_id IS NULL OR t.video_id IS NULL
