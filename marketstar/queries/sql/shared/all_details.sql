-- uses: usable_responses
SELECT response_id, fetched_at, is_current, as_of, request_id AS product_id,
       try_cast((doc -> 'day_ago_created')::VARCHAR AS INT) AS day_ago_created,
       try_cast((doc -> '$.brand.id')::VARCHAR AS BIGINT) AS brand_id,
       CASE WHEN json_type(doc -> '$.brand.name') = 'VARCHAR'
            THEN doc ->> '$.brand.name' END AS brand_name,
       try_cast((doc -> '$.current_seller.id')::VARCHAR AS BIGINT) AS current_seller_id
FROM usable_responses
WHERE feed = 'detail'
