-- uses: enriched
SELECT DISTINCT as_of, product_id, product_name, brand_id, original_price, discount, price,
       discount_percent, rating, review_count, quantity_sold, shop_id, date_id
FROM enriched
