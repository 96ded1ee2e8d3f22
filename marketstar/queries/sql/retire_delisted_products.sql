-- uses: messages, latest_messages, loaded_products
WITH load_days AS (
    SELECT DISTINCT DATE '1970-01-01' + floor(epoch(msg_time) / 86400)::INT AS day
    FROM messages WHERE topic = 'Product' AND reason IS NULL
), sent AS (
    SELECT record_id AS product_id, DATE '1970-01-01' + floor(epoch(msg_time) / 86400)::INT AS last_sent
    FROM latest_messages WHERE topic = 'Product'
), missed AS (
    SELECT *, (SELECT count(*) FROM load_days WHERE day > last_sent)::INT AS missed_days FROM sent
)
SELECT product_id,
       CASE WHEN missed_days >= 3 THEN 'delisted' WHEN missed_days >= 0 THEN 'listed' ELSE 'unseen'
       END AS status,
       last_sent, missed_days, price, quantity_sold, shop_id
FROM loaded_products LEFT JOIN missed USING (product_id)
