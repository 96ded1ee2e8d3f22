-- uses: responses, usable_responses, items
WITH requested AS (
    SELECT as_of, request_id AS category, page_no, count(*) AS attempts, count(doc) > 0 AS landed
    FROM responses WHERE feed = 'listing' GROUP BY ALL
), expected AS (
    SELECT as_of, category, unnest(range(1, last_page + 1))::INT AS page_no, true AS is_expected
    FROM (
        SELECT as_of, request_id AS category,
               arg_min(try_cast((doc -> '$.paging.last_page')::VARCHAR AS INT), page_no) AS last_page
        FROM usable_responses WHERE feed = 'listing' AND is_current GROUP BY ALL
    )
), counts AS (
    SELECT as_of, category, page_no, count(*) AS n FROM items GROUP BY ALL
)
SELECT as_of, category, page_no, is_expected IS NOT NULL AS expected,
       CASE WHEN landed THEN 'landed' WHEN NOT landed THEN 'failed' ELSE 'missing' END AS state,
       coalesce(attempts, 0) AS attempts,
       CASE WHEN landed THEN coalesce(n, 0)::INT END AS item_count
FROM expected
FULL JOIN requested USING (as_of, category, page_no)
LEFT JOIN counts USING (as_of, category, page_no)
