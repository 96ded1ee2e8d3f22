-- uses: responses
SELECT as_of, feed, count(*) AS responses, count(doc) AS usable,
       count(*) FILTER (http_status = 200 AND doc IS NULL) AS unreadable,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (make_timestamp(epoch_us(fetched_at))::DATE > as_of) AS late,
       count(DISTINCT (request_id, page_no)) AS requests,
       requests - count(DISTINCT (request_id, page_no)) FILTER (doc IS NOT NULL) AS unanswered
FROM responses
GROUP BY as_of, feed
