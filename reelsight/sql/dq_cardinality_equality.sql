-- Per-id row counts that differ between the raw and snapshot tables.
WITH a AS (SELECT external_id AS value, count(*) AS num_rows FROM raw_content GROUP BY 1),
     b AS (SELECT external_id AS value, count(*) AS num_rows FROM raw_metrics_snapshots GROUP BY 1)
SELECT 'a_minus_b' AS which_diff, value, num_rows FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS which_diff, value, num_rows FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
