-- Each distinct normalised seed handle with the smallest channel id whose handle matches (ignoring case).
WITH h AS (SELECT channel_handle, row_number() OVER () AS ord FROM channel_seeds),
n AS (SELECT '@' || regexp_replace(regexp_replace(channel_handle, '^\s+|\s+$', '', 'g'), '^@+', '') AS handle, ord
      FROM h WHERE channel_handle IS NOT NULL AND regexp_replace(channel_handle, '^\s+|\s+$', '', 'g') <> ''),
firsts AS (SELECT lower(handle) AS k, arg_min(handle, ord) AS handle FROM n GROUP BY 1),
ok AS (SELECT * FROM api_pages WHERE kind = 'channels' AND json_valid(body) AND json_type(body) = 'OBJECT'
                                  AND NOT list_contains(json_keys(body), 'error')),
ch AS (SELECT json_extract_string(item, '$.id') AS id, json_extract_string(item, '$.snippet.customUrl') AS url
       FROM (SELECT unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM ok)),
m AS (SELECT lower('@' || regexp_replace(regexp_replace(url, '^\s+|\s+$', '', 'g'), '^@+', '')) AS k, min(id) AS channel_id
      FROM ch WHERE id IS NOT NULL AND url IS NOT NULL GROUP BY 1)
SELECT f.handle, m.channel_id FROM firsts f LEFT JOIN m USING (k)
