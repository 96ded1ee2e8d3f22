-- uses: responses
SELECT *, row_number() OVER (
              PARTITION BY feed, as_of, request_id, page_no
              ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_current
FROM responses
WHERE doc IS NOT NULL
