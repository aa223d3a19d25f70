-- Landed page programs outside the accepted list.
SELECT program AS value_field, count(*) AS n_records FROM api_pages
WHERE program IS NOT NULL AND program NOT IN ('keywords', 'competitors', 'trending') GROUP BY 1
