-- uses: messages
SELECT product_id, nullif(product_name, '') AS product_name, brand_id, original_price, discount,
       price, discount_percent, rating, review_count, quantity_sold, shop_id, date_id
FROM (SELECT *, unnest(range(deliveries)) FROM messages)
WHERE topic = 'Product' AND coalesce(reason, '') IN ('', 'missing_value', 'too_long')
