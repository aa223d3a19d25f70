-- Stored external ids that occur more than once.
SELECT external_id AS unique_field, count(*) AS n_records
FROM raw_content WHERE external_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
