-- Pages numbered outside 1..10.
SELECT run_id, program, kind, request, page_no FROM api_pages WHERE page_no < 1 OR page_no > 10
