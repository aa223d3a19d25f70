WITH bodies AS (
  SELECT *, CASE json_type(body, '$.id') WHEN 'OBJECT' THEN body ->> '$.id.videoId' ELSE body ->> '$.id' END AS external_id
  FROM (SELECT * FROM lake_objects WHERE key LIKE 'raw/youtube/%.json' AND json_valid(body))
  WHERE json_type(body) = 'OBJECT')
SELECT external_id, last_modified AS fetched_at, key, body AS payload
FROM bodies
WHERE external_id <> '' AND external_id NOT IN (SELECT external_id FROM raw_content WHERE source = 'youtube')
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY last_modified, key) = 1
