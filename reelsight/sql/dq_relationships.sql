-- YouTube snapshots whose video has no stored YouTube row.
SELECT c.id, c.external_id FROM raw_metrics_snapshots c
WHERE c.source = 'youtube' AND c.external_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_content p WHERE p.source = 'youtube' AND p.external_id = c.external_id)
