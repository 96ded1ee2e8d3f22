SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
               THEN body::JSON END AS doc
FROM (
    SELECT 'listing' AS feed, response_id, as_of, fetched_at, category AS request_id, page_no,
           http_status, body
    FROM listing_responses
    UNION
    SELECT 'detail', response_id, as_of, fetched_at, product_id, NULL, http_status, body
    FROM detail_responses
    UNION
    SELECT 'seller', response_id, as_of, fetched_at, seller_id, NULL, http_status, body
    FROM seller_responses
)
