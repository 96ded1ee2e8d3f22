-- uses: usable_responses
-- A JSON value's own text keeps its quote marks, so only real numbers survive the casts.
SELECT response_id, fetched_at, is_current, as_of, request_id AS category, page_no,
       item_position::INT AS item_position,
       try_cast((item -> 'id')::VARCHAR AS BIGINT) AS product_id,
       CASE WHEN json_type(item -> 'name') = 'VARCHAR' THEN item ->> 'name' END AS product_name,
       try_cast((item -> 'original_price')::VARCHAR AS BIGINT) AS original_price,
       try_cast((item -> 'discount')::VARCHAR AS BIGINT) AS discount,
       try_cast((item -> 'price')::VARCHAR AS BIGINT) AS price,
       try_cast((item -> 'discount_rate')::VARCHAR AS DOUBLE) AS discount_percent,
       try_cast((item -> 'rating_average')::VARCHAR AS DOUBLE) AS rating,
       try_cast((item -> 'review_count')::VARCHAR AS BIGINT) AS review_count,
       CASE WHEN json_type(item -> 'quantity_sold') = 'OBJECT'
            THEN try_cast((item -> '$.quantity_sold.value')::VARCHAR AS BIGINT)
            ELSE 0 END AS quantity_sold,
       try_cast((item -> 'seller_id')::VARCHAR AS BIGINT) AS shop_id
FROM (
    SELECT *, unnest(elements) AS item, generate_subscripts(elements, 1) - 1 AS item_position
    FROM (
        SELECT * EXCLUDE (body, doc), json_extract(doc, '$.data[*]') AS elements
        FROM usable_responses
        WHERE feed = 'listing'
    )
)
WHERE product_id IS NOT NULL
