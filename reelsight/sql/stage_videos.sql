-- Staging: first write per stored YouTube video, flattened to 27 typed columns (as of 2026-12-01 UTC).
WITH src AS (
  SELECT external_id AS video_id, fetched_at, payload AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY id) AS rn FROM raw_content WHERE source = 'youtube')
  WHERE rn = 1),
f AS (
  SELECT video_id, fetched_at,
    coalesce(json_extract_string(p, '$.snippet.localized.title'), json_extract_string(p, '$.snippet.title')) AS title,
    left(coalesce(json_extract_string(p, '$.snippet.localized.description'), json_extract_string(p, '$.snippet.description'), ''), 1000) AS description,
    json_extract_string(p, '$.snippet.channelId') AS channel_id,
    json_extract_string(p, '$.snippet.channelTitle') AS channel_title,
    TRY_CAST(json_extract_string(p, '$.snippet.publishedAt') AS TIMESTAMPTZ) AS published_at,
    json_extract_string(p, '$.snippet.categoryId') AS category_id,
    json_extract_string(p, '$.snippet.defaultAudioLanguage') AS default_audio_language,
    coalesce(TRY_CAST(json_extract_string(p, '$.statistics.viewCount') AS BIGINT), 0) AS view_count,
    coalesce(TRY_CAST(json_extract_string(p, '$.statistics.likeCount') AS BIGINT), 0) AS like_count,
    coalesce(TRY_CAST(json_extract_string(p, '$.statistics.commentCount') AS BIGINT), 0) AS comment_count,
    json_extract_string(p, '$.contentDetails.duration') AS duration,
    coalesce(CAST(json_extract(p, '$.snippet.tags') AS VARCHAR[]), []::VARCHAR[]) AS tags,
    coalesce(CAST(json_extract(p, '$._filter_metadata.detected_topics') AS VARCHAR[]), []::VARCHAR[]) AS detected_topics,
    json_extract_string(p, '$._filter_metadata.detected_language') AS detected_language,
    json_extract_string(p, '$._filter_metadata.category_name') AS category_name,
    coalesce(CAST(json_extract(p, '$.topicDetails.topicCategories') AS VARCHAR[]), []::VARCHAR[]) AS topic_categories,
    TRY_CAST(json_extract_string(p, '$._channel_metadata.subscriberCount') AS BIGINT) AS channel_subscriber_count,
    TRY_CAST(json_extract_string(p, '$._channel_metadata.hiddenSubscriberCount') AS BOOLEAN) AS channel_hidden_subscribers,
    TRY_CAST(json_extract_string(p, '$._channel_metadata.videoCount') AS BIGINT) AS channel_video_count,
    coalesce(TRY_CAST(json_extract_string(p, '$._source_flags.youtube_trending') AS BOOLEAN), false) AS yt_trending_seen
  FROM src),
d AS (
  SELECT *,
    CASE WHEN duration IS NOT NULL THEN CAST(
      coalesce(TRY_CAST(regexp_extract(duration, 'PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 1) AS BIGINT), 0) * 3600
      + coalesce(TRY_CAST(regexp_extract(duration, 'PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 2) AS BIGINT), 0) * 60
      + coalesce(TRY_CAST(regexp_extract(duration, 'PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 3) AS BIGINT), 0) AS INTEGER)
    END AS duration_seconds
  FROM f)
SELECT video_id, title, description, channel_id, channel_title, published_at, category_id, default_audio_language,
  (default_audio_language IS NULL OR lower(default_audio_language) = 'zxx' OR lower(default_audio_language) LIKE 'en%')
    AS audio_language_is_english,
  view_count, like_count, comment_count, duration_seconds,
  (coalesce(list_has_any(tags, ['shorts', 'shortsfeed', 'youtubeshorts', 'shortsvideo']), false)
   OR coalesce(title, '') ILIKE '%#shorts%' OR coalesce(title, '') ILIKE '%| shorts%'
   OR (coalesce(title, '') ILIKE '%shorts%' AND length(coalesce(title, '')) BETWEEN 1 AND 50)
   OR coalesce(duration IS NOT NULL AND duration_seconds < 60, false)) AS is_short,
  tags, detected_topics, detected_language, category_name, topic_categories,
  CASE WHEN view_count > 0 THEN (like_count + comment_count)::DOUBLE / view_count::DOUBLE ELSE 0.0 END AS engagement_ratio_raw,
  CASE WHEN view_count > 0 THEN ((20000 * (like_count + comment_count) + view_count) // (2 * view_count))::DOUBLE / 100.0
       ELSE 0.0 END AS engagement_rate,
  date_trunc('day', timezone('UTC', fetched_at)) AS fetched_date,
  CAST(trunc((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(published_at))::DOUBLE / 86400000000.0) AS BIGINT)
    AS days_since_published,
  channel_subscriber_count, channel_hidden_subscribers, channel_video_count, yt_trending_seen
FROM d
