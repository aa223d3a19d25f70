-- One snapshot per item of parsable video-detail and chart pages; one bad counter nulls all three.
WITH p AS (SELECT * FROM api_pages WHERE kind IN ('videos', 'chart') AND json_valid(body) AND json_type(body) = 'OBJECT'
                                      AND NOT list_contains(json_keys(body), 'error')),
i AS (SELECT landed_at, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM p),
c AS (SELECT landed_at,
        CASE WHEN json_type(item, '$.id') = 'OBJECT' THEN coalesce(json_extract_string(item, '$.id.videoId'), '')
             ELSE coalesce(json_extract_string(item, '$.id'), '') END AS vid,
        json_extract_string(item, '$.statistics.viewCount') AS v,
        json_extract_string(item, '$.statistics.likeCount') AS l,
        json_extract_string(item, '$.statistics.commentCount') AS c
      FROM i WHERE item IS NOT NULL AND json_type(item) <> 'NULL'),
o AS (SELECT *, (v IS NULL OR regexp_full_match(v, '[0-9]+')) AND (l IS NULL OR regexp_full_match(l, '[0-9]+'))
                AND (c IS NULL OR regexp_full_match(c, '[0-9]+')) AS ok FROM c)
SELECT 'youtube' AS source, vid AS external_id, landed_at AS fetched_at,
       CASE WHEN ok THEN TRY_CAST(v AS BIGINT) END AS view_count,
       CASE WHEN ok THEN TRY_CAST(l AS BIGINT) END AS like_count,
       CASE WHEN ok THEN TRY_CAST(c AS BIGINT) END AS comment_count
FROM o WHERE vid <> ''
