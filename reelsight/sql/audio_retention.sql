-- Raw-lake objects whose audio language is not English, with their archive keys.
WITH o AS (SELECT key, json_extract_string(body, '$.snippet.defaultAudioLanguage') AS lang FROM lake_objects
           WHERE starts_with(key, 'raw/youtube/') AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT key, lang AS audio_language, 'archive/raw/youtube/' || substr(key, 13) AS archive_key FROM o
WHERE NOT (lang IS NULL OR lower(lang) = 'zxx' OR lower(lang) LIKE 'en%' OR lang = '')
