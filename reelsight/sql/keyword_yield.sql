-- Per search term: distinct videos found, how many had details, how many are not stored yet.
WITH ok AS (SELECT * FROM api_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
                                      AND NOT list_contains(json_keys(body), 'error')),
s AS (SELECT * FROM ok WHERE program = 'keywords' AND kind = 'search'),
terms AS (SELECT DISTINCT request AS term FROM s),
found AS (SELECT DISTINCT request AS term, json_extract_string(item, '$.id.videoId') AS vid FROM (
            SELECT request, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM s)
          WHERE json_extract_string(item, '$.id.videoId') IS NOT NULL AND json_extract_string(item, '$.id.videoId') <> ''),
det AS (SELECT DISTINCT vid FROM (
          SELECT CASE WHEN json_type(item, '$.id') = 'OBJECT' THEN coalesce(json_extract_string(item, '$.id.videoId'), '')
                      ELSE coalesce(json_extract_string(item, '$.id'), '') END AS vid
          FROM (SELECT unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM ok WHERE kind = 'videos')
          WHERE item IS NOT NULL AND json_type(item) <> 'NULL') WHERE vid <> ''),
st AS (SELECT DISTINCT external_id AS vid FROM raw_content WHERE source = 'youtube'),
c AS (SELECT f.term, count(*) AS found, count(d.vid) AS hydrated,
             count(*) FILTER (WHERE d.vid IS NOT NULL AND st.vid IS NULL) AS new
      FROM found f LEFT JOIN det d ON d.vid = f.vid LEFT JOIN st ON st.vid = f.vid GROUP BY f.term)
SELECT t.term, coalesce(c.found, 0) AS found, coalesce(c.hydrated, 0) AS hydrated, coalesce(c.new, 0) AS new
FROM terms t LEFT JOIN c USING (term)
