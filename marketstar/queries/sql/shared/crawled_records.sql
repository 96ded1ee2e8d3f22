-- uses: crawled_products, crawled_brands, crawled_shops, calendars
SELECT as_of, 'Product' AS topic, product_id AS record_id, product_name AS label,
       price AS amount, product_name AS name
FROM crawled_products
UNION ALL
SELECT as_of, 'Brand', brand_id, brand_name, NULL, brand_name FROM crawled_brands
UNION ALL
SELECT as_of, 'Shop', shop_id, shop_name, total_follower, shop_name FROM crawled_shops
UNION ALL
SELECT as_of, 'Date', date_id, cal_date::VARCHAR, days_ago, month_name FROM calendars
