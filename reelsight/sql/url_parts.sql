-- Links in stored descriptions split into host, path and utm_source.
WITH t AS (
  SELECT id, list_filter(string_split_regex(json_extract_string(payload, '$.snippet.description'), '\s+'), lambda x: x <> '') AS toks
  FROM raw_content WHERE source = 'youtube'),
u AS (SELECT id, CAST(pos AS INTEGER) - 1 AS pos, toks[pos] AS url FROM (SELECT id, toks, unnest(range(1, len(toks) + 1)) AS pos FROM t)),
k AS (SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS b FROM u
      WHERE contains(url, '://') OR starts_with(url, 'www.'))
SELECT id, pos, url,
  split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS host,
  split_part(CASE WHEN instr(b, '/') > 0 THEN substr(b, instr(b, '/') + 1)
                  WHEN instr(b, '?') > 0 THEN substr(b, instr(b, '?')) ELSE b END, '?', 1) AS path,
  CASE WHEN instr(url, 'utm_source=') > 0
       THEN nullif(split_part(substr(url, instr(url, 'utm_source=') + 11), '&', 1), '') END AS utm_source
FROM k
