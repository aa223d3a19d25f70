-- Pages that do not follow the previous page number of their request.
SELECT run_id, program, kind, request, page_no, prev AS previous_page_no FROM (
  SELECT *, lag(page_no) OVER (PARTITION BY run_id, program, kind, request ORDER BY page_no) AS prev FROM api_pages)
WHERE prev IS NOT NULL AND page_no <> prev + 1
