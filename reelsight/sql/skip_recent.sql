-- Stored YouTube keys fetched in the 7 days before 2026-12-01 UTC.
SELECT DISTINCT external_id FROM raw_content
WHERE source = 'youtube' AND fetched_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY
