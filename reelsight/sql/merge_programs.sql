-- One candidate per id: keywords, then competitors, then the chart; earliest find within a program; chart flag OR-ed.
WITH ok AS (SELECT * FROM api_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
                                      AND NOT list_contains(json_keys(body), 'error')),
items AS (SELECT program, kind, request_ord, page_no, landed_at, pos - 1 AS item_pos, items[pos] AS item FROM (
            SELECT *, CAST(json_extract(body, '$.items') AS JSON[]) AS items,
                   unnest(range(1, len(CAST(json_extract(body, '$.items') AS JSON[])) + 1)) AS pos FROM ok)),
found AS (
  SELECT program, request_ord, page_no, landed_at, item_pos,
    CASE WHEN program = 'keywords' AND kind = 'search' THEN json_extract_string(item, '$.id.videoId')
         WHEN program = 'competitors' AND kind = 'playlistItems' THEN json_extract_string(item, '$.contentDetails.videoId')
         WHEN program = 'trending' AND kind = 'chart' THEN
           CASE WHEN json_type(item, '$.id') = 'OBJECT' THEN coalesce(json_extract_string(item, '$.id.videoId'), '')
                ELSE coalesce(json_extract_string(item, '$.id'), '') END END AS video_id
  FROM items),
vok AS (SELECT * FROM api_pages WHERE kind = 'videos' AND json_valid(body) AND json_type(body) = 'OBJECT'
                                  AND NOT list_contains(json_keys(body), 'error')),
details AS (SELECT DISTINCT CASE WHEN json_type(item, '$.id') = 'OBJECT' THEN coalesce(json_extract_string(item, '$.id.videoId'), '')
                                 ELSE coalesce(json_extract_string(item, '$.id'), '') END AS video_id
            FROM (SELECT unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM vok)
            WHERE item IS NOT NULL AND json_type(item) <> 'NULL'),
cands AS (SELECT f.* FROM found f WHERE f.video_id IS NOT NULL AND f.video_id <> ''
            AND (f.program = 'trending' OR f.video_id IN (SELECT video_id FROM details WHERE video_id <> ''))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY
             CASE program WHEN 'keywords' THEN 0 WHEN 'competitors' THEN 1 ELSE 2 END,
             landed_at, request_ord, page_no, item_pos) AS rn FROM cands)
SELECT r.video_id, r.program, r.video_id IN (SELECT video_id FROM cands WHERE program = 'trending') AS trending
FROM ranked r WHERE rn = 1
