-- Landed pages per program and kind, one column per kind.
SELECT program,
       count(*) FILTER (WHERE kind = 'search') AS search,
       count(*) FILTER (WHERE kind = 'channels') AS channels,
       count(*) FILTER (WHERE kind = 'playlistItems') AS "playlistItems",
       count(*) FILTER (WHERE kind = 'chart') AS chart,
       count(*) FILTER (WHERE kind = 'videos') AS videos
FROM api_pages GROUP BY program
