-- Channels of stored YouTube videos whose documents have no _channel_metadata key.
SELECT json_extract_string(payload, '$.snippet.channelId') AS channel_id, count(*) AS row_count
FROM raw_content
WHERE source = 'youtube' AND NOT list_contains(json_keys(payload), '_channel_metadata')
  AND json_extract_string(payload, '$.snippet.channelId') IS NOT NULL
GROUP BY 1
