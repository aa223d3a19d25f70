-- Raw-lake objects with their video id and audio language (unparsable bodies flagged).
WITH o AS (SELECT key, CASE WHEN json_valid(body) THEN body END AS b FROM lake_objects WHERE starts_with(key, 'raw/youtube/')),
p AS (SELECT key, b, coalesce(json_type(b) = 'OBJECT', false) AS parsable FROM o)
SELECT key, parsable,
  CASE WHEN parsable THEN CASE WHEN json_type(b, '$.id') = 'OBJECT' THEN coalesce(json_extract_string(b, '$.id.videoId'), '')
                               ELSE coalesce(json_extract_string(b, '$.id'), '') END END AS video_id,
  CASE WHEN parsable THEN json_extract_string(b, '$.snippet.defaultAudioLanguage') END AS audio_language
FROM p
