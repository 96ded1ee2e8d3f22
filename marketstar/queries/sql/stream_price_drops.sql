-- uses: messages
SELECT msg_partition, msg_offset, msg_time, product_id, shop_id,
       lag(price) OVER (PARTITION BY product_id ORDER BY row_id) AS old_price,
       price AS new_price, (old_price - price) / old_price AS drop_share
FROM messages
WHERE topic = 'Product' AND reason IS NULL AND price > 0
QUALIFY price::HUGEINT * 10 <= old_price::HUGEINT * 9
