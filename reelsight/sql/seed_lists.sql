-- Competitor handles (by stored position) and search terms, trimmed, blanks dropped.
WITH h AS (SELECT channel_handle, CAST(row_number() OVER () - 1 AS INTEGER) AS ord FROM channel_seeds),
v AS (SELECT 'handle' AS kind, ord, regexp_replace(channel_handle, '^\s+|\s+$', '', 'g') AS value FROM h
      UNION ALL
      SELECT 'term', term_ord, regexp_replace(term, '^\s+|\s+$', '', 'g') FROM search_terms)
SELECT kind, ord, value FROM v WHERE value IS NOT NULL AND value <> ''
