-- Distinct discovered videos per combination of programs.
WITH p AS (SELECT * FROM api_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
                                     AND NOT list_contains(json_keys(body), 'error')),
i AS (SELECT program, kind, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM p),
ids AS (SELECT DISTINCT program,
          CASE WHEN program = 'keywords' AND kind = 'search' THEN json_extract_string(item, '$.id.videoId')
               WHEN program = 'competitors' AND kind = 'playlistItems' THEN json_extract_string(item, '$.contentDetails.videoId')
               WHEN program = 'trending' AND kind = 'chart' THEN
                 CASE WHEN json_type(item, '$.id') = 'OBJECT' THEN coalesce(json_extract_string(item, '$.id.videoId'), '')
                      ELSE coalesce(json_extract_string(item, '$.id'), '') END END AS video_id
        FROM i)
SELECT programs, count(*) AS videos FROM (
  SELECT video_id, array_to_string(list_sort(list(program)), '+') AS programs
  FROM ids WHERE video_id IS NOT NULL AND video_id <> '' GROUP BY video_id)
GROUP BY programs
