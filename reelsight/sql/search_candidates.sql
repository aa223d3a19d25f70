-- Ids found by the search terms within 10 pages, first seen (landing time, request, page, position) wins.
WITH ok AS (SELECT * FROM api_pages WHERE program = 'keywords' AND kind = 'search' AND json_valid(body)
                                      AND json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'error')),
items AS (SELECT request, request_ord, page_no, landed_at, pos - 1 AS item_pos, items[pos] AS item FROM (
            SELECT *, CAST(json_extract(body, '$.items') AS JSON[]) AS items,
                   unnest(range(1, len(CAST(json_extract(body, '$.items') AS JSON[])) + 1)) AS pos FROM ok)),
ids AS (SELECT json_extract_string(item, '$.id.videoId') AS video_id, * FROM items)
SELECT video_id, request, request_ord, page_no, CAST(item_pos AS INTEGER) AS item_pos, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY landed_at, request_ord, page_no, item_pos) AS rn
  FROM ids WHERE video_id IS NOT NULL AND video_id <> '')
WHERE rn = 1
