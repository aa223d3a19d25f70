-- Landing-time ranges of programs that overlap within a run (or are empty).
WITH r AS (SELECT run_id, program, min(landed_at) AS lower_bound, max(landed_at) AS upper_bound
           FROM api_pages GROUP BY 1, 2),
     w AS (SELECT *, lead(lower_bound) OVER (PARTITION BY run_id ORDER BY lower_bound, upper_bound) AS nxt FROM r)
SELECT run_id, program, lower_bound, upper_bound FROM w
WHERE lower_bound IS NULL OR upper_bound IS NULL OR lower_bound >= upper_bound
   OR (nxt IS NOT NULL AND upper_bound > nxt)
