-- Videos stored more than once: first (smallest id) against latest (newest time, then id).
WITH y AS (SELECT external_id, id, fetched_at, json_extract_string(payload, '$.snippet.title') AS title,
                  TRY_CAST(json_extract_string(payload, '$.statistics.viewCount') AS BIGINT) AS views
           FROM raw_content WHERE source = 'youtube'),
r AS (SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY id) AS rf,
               row_number() OVER (PARTITION BY external_id ORDER BY fetched_at DESC, id DESC) AS rl,
               count(*) OVER (PARTITION BY external_id) AS copies FROM y)
SELECT f.external_id, f.copies, f.fetched_at AS first_fetched_at, l.fetched_at AS latest_fetched_at,
       l.views - f.views AS view_change, f.title IS DISTINCT FROM l.title AS title_changed
FROM r f JOIN r l ON f.external_id = l.external_id AND f.rf = 1 AND l.rl = 1
WHERE f.copies >= 2
