-- Newest stored document per source and video.
SELECT id, source, external_id, fetched_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY source, external_id ORDER BY fetched_at DESC, id DESC) AS rn
  FROM raw_content)
WHERE rn = 1
