-- First-write stored YouTube rows whose counters or publish time do not parse, one row per bad field.
WITH first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY id) AS rn
                              FROM raw_content WHERE source = 'youtube') WHERE rn = 1),
f AS (SELECT id, external_id,
        json_extract_string(payload, '$.statistics.viewCount') AS v,
        json_extract_string(payload, '$.statistics.likeCount') AS l,
        json_extract_string(payload, '$.statistics.commentCount') AS c,
        json_extract_string(payload, '$.snippet.publishedAt') AS p
      FROM first)
SELECT id, external_id, 'viewCount' AS field, v AS raw_value FROM f WHERE v IS NOT NULL AND TRY_CAST(v AS BIGINT) IS NULL
UNION ALL SELECT id, external_id, 'likeCount', l FROM f WHERE l IS NOT NULL AND TRY_CAST(l AS BIGINT) IS NULL
UNION ALL SELECT id, external_id, 'commentCount', c FROM f WHERE c IS NOT NULL AND TRY_CAST(c AS BIGINT) IS NULL
UNION ALL SELECT id, external_id, 'publishedAt', p FROM f WHERE p IS NOT NULL AND TRY_CAST(p AS TIMESTAMPTZ) IS NULL
