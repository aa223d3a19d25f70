-- Landed pages per quarantine reason (every reason listed).
WITH v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS valid_body FROM api_pages),
c AS (
  SELECT CASE WHEN coalesce(json_type(valid_body) <> 'OBJECT', true) THEN 'unparsable'
              WHEN list_contains(json_keys(valid_body), 'error') THEN 'error'
              WHEN row_number() OVER (PARTITION BY run_id, program, kind, request, request_ord, page_no, landed_at, body) > 1
                THEN 'duplicate'
              ELSE 'ok' END AS reason
  FROM v),
r AS (SELECT unnest(['unparsable', 'error', 'duplicate', 'ok']) AS reason)
SELECT r.reason, count(c.reason) AS pages FROM r LEFT JOIN c ON c.reason = r.reason GROUP BY r.reason
