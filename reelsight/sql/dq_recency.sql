-- Sources whose newest stored row is older than a day before 2026-12-01 UTC.
SELECT source, max(fetched_at) AS most_recent FROM raw_content GROUP BY 1
HAVING max(fetched_at) < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 DAY
