WITH copies AS (
  SELECT external_id, CAST(date_trunc('week', fetched_at) AS DATE) AS week, fetched_at, id,
         payload ->> '$.snippet.categoryId' AS category_id,
         coalesce(TRY_CAST(payload ->> '$.statistics.viewCount' AS BIGINT), 0) AS views,
         coalesce(TRY_CAST(payload ->> '$.statistics.likeCount' AS BIGINT), 0)
           + coalesce(TRY_CAST(payload ->> '$.statistics.commentCount' AS BIGINT), 0) AS interactions
  FROM raw_content WHERE source = 'youtube'),
newest AS (
  SELECT * FROM copies
  QUALIFY row_number() OVER (PARTITION BY external_id, week ORDER BY fetched_at DESC, id DESC) = 1),
weekly AS (
  SELECT category_id, week, count(*) AS videos,
         median(CASE WHEN views > 0 THEN interactions / views ELSE 0 END) AS median_ratio
  FROM newest GROUP BY ALL)
SELECT w.*, w.median_ratio - b.median_ratio AS change
FROM weekly w LEFT JOIN weekly b ON w.category_id IS NOT DISTINCT FROM b.category_id AND b.week = w.week - 7
