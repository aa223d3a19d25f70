-- Search terms never searched, and searched requests that are not terms (as sets).
SELECT 'a_minus_b' AS which_diff, value FROM (
  SELECT term AS value FROM search_terms EXCEPT SELECT request FROM api_pages WHERE program = 'keywords')
UNION ALL
SELECT 'b_minus_a' AS which_diff, value FROM (
  SELECT request AS value FROM api_pages WHERE program = 'keywords' EXCEPT SELECT term FROM search_terms)
