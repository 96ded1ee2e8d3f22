-- uses: messages
WITH sent AS (
    SELECT product_id, brand_id, quantity_sold, row_id,
           make_timestamp(epoch_us(msg_time))::DATE AS day
    FROM messages WHERE topic = 'Product' AND reason IS NULL
), states AS (
    SELECT load_day, brand_id, quantity_sold
    FROM (
        SELECT * FROM sent
        UNION ALL
        SELECT product_id, brand_id, quantity_sold, 0, DATE '0001-01-01' FROM fact_product
    )
    JOIN (SELECT DISTINCT day AS load_day FROM sent) ON day <= load_day
    QUALIFY row_id = max(row_id) OVER (PARTITION BY load_day, product_id)
)
SELECT load_day, brand_id, count(*) AS products, sum(quantity_sold)::BIGINT AS total_sold
FROM states
GROUP BY load_day, brand_id
