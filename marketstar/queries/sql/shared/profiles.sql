-- uses: usable_responses
SELECT as_of, request_id AS shop_id,
       CASE WHEN json_type(seller -> 'name') = 'VARCHAR' THEN seller ->> 'name' END AS shop_name,
       try_cast((seller -> 'avg_rating_point')::VARCHAR AS DECIMAL(8, 4)) AS avg_rating_point,
       try_cast((seller -> 'days_since_joined')::VARCHAR AS INT) AS days_since_joined,
       try_cast((seller -> 'review_count')::VARCHAR AS BIGINT) AS review_count,
       try_cast((seller -> 'total_follower')::VARCHAR AS BIGINT) AS total_follower
FROM (SELECT *, doc -> '$.data.seller' AS seller FROM usable_responses WHERE feed = 'seller')
WHERE is_current AND json_type(seller) = 'OBJECT'
