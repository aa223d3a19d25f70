-- Stored YouTube rows without channel metadata whose channel has landed details, with the values filled in.
WITH ok AS (SELECT * FROM api_pages WHERE kind = 'channels' AND json_valid(body) AND json_type(body) = 'OBJECT'
                                      AND NOT list_contains(json_keys(body), 'error')),
items AS (SELECT landed_at, request_ord, page_no, pos, items[pos] AS item FROM (
            SELECT landed_at, request_ord, page_no, CAST(json_extract(body, '$.items') AS JSON[]) AS items,
                   unnest(range(1, len(CAST(json_extract(body, '$.items') AS JSON[])) + 1)) AS pos FROM ok)),
ch AS (SELECT json_extract_string(item, '$.id') AS channel_id,
              TRY_CAST(json_extract_string(item, '$.statistics.subscriberCount') AS BIGINT) AS subscriber_count,
              TRY_CAST(json_extract_string(item, '$.statistics.videoCount') AS BIGINT) AS video_count,
              TRY_CAST(json_extract_string(item, '$.statistics.hiddenSubscriberCount') AS BOOLEAN) AS hidden_subscriber_count,
              row_number() OVER (PARTITION BY json_extract_string(item, '$.id')
                                 ORDER BY landed_at DESC, request_ord DESC, page_no DESC, pos DESC) AS rn
       FROM items WHERE json_extract_string(item, '$.id') IS NOT NULL),
t AS (SELECT id, external_id, json_extract_string(payload, '$.snippet.channelId') AS channel_id FROM raw_content
      WHERE source = 'youtube' AND NOT list_contains(json_keys(payload), '_channel_metadata')
        AND json_extract_string(payload, '$.snippet.channelId') IS NOT NULL)
SELECT t.id, t.external_id, t.channel_id, ch.subscriber_count, ch.video_count, ch.hidden_subscriber_count
FROM t JOIN ch ON ch.channel_id = t.channel_id AND ch.rn = 1
