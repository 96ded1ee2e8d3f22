-- uses: latest_messages
SELECT product_id, product_name, brand_id, original_price, discount, price, discount_percent,
       rating, review_count, quantity_sold, shop_id, date_id
FROM latest_messages WHERE topic = 'Product'
UNION ALL
SELECT * FROM fact_product
WHERE product_id NOT IN (SELECT record_id FROM latest_messages WHERE topic = 'Product')
