-- uses: lines
SELECT line_id,
       CASE reason WHEN 'malformed' THEN reason WHEN 'bad_type' THEN 'mistyped' ELSE 'ok' END AS state,
       product_id, product_name, brand_id, original_price, discount, price, discount_percent,
       rating, review_count, quantity_sold, shop_id, date_id
FROM lines
WHERE topic = 'Product'
