-- uses: responses, items, details, enriched, profiles
WITH lacking AS (
    SELECT as_of, 'detail' AS feed, product_id AS request_id
    FROM items ANTI JOIN details USING (as_of, product_id)
    UNION
    SELECT enriched.as_of, 'seller', current_seller_id
    FROM enriched
    ANTI JOIN profiles ON profiles.as_of = enriched.as_of AND profiles.shop_id = current_seller_id
    WHERE current_seller_id IS NOT NULL
)
SELECT as_of, feed AS kind, request_id, count(response_id) AS attempts,
       last(http_status ORDER BY fetched_at, response_id) AS last_status
FROM lacking LEFT JOIN responses USING (as_of, feed, request_id)
GROUP BY as_of, feed, request_id
