-- uses: judged_items
SELECT as_of, product_id, product_name, brand_id, original_price, discount, price,
       discount_percent, rating, review_count, quantity_sold, shop_id, date_id, brand_name,
       shop_name, cal_date
FROM judged_items
WHERE reason IS NULL
