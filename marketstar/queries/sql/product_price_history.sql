-- uses: messages
WITH counted AS (
    SELECT product_id, msg_time, original_price, discount, price,
           (original_price, discount, price) AS prices
    FROM messages
    WHERE topic = 'Product' AND reason IS NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id, msg_time)
), flagged AS (
    SELECT *, prices IS DISTINCT FROM lag(prices) OVER (PARTITION BY product_id ORDER BY msg_time)
               AS starts
    FROM counted
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY product_id ORDER BY msg_time)::INT AS version_no
    FROM flagged
)
SELECT product_id, version_no, original_price, discount, price, min(msg_time) AS valid_from,
       lead(min(msg_time)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
       count(*) AS messages
FROM numbered
GROUP BY product_id, version_no, original_price, discount, price
