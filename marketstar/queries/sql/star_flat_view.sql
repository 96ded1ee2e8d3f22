SELECT fact_product.*, brand_name, shop_name, avg_rating_point, days_since_joined, total_follower,
       dim_shop.review_count AS shop_review_count, dim_date.* EXCLUDE (date_id)
FROM fact_product
JOIN dim_brand USING (brand_id)
LEFT JOIN dim_shop USING (shop_id)
LEFT JOIN dim_date USING (date_id)
