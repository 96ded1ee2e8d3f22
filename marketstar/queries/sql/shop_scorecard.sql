SELECT shop_id, shop_name, avg_rating_point, total_follower, count(product_id) AS products,
       count(DISTINCT brand_id) AS brands, coalesce(sum(quantity_sold), 0)::BIGINT AS total_sold,
       coalesce(sum(price::HUGEINT * quantity_sold), 0)::DECIMAL(38, 0) AS revenue,
       sum(rating * weight) / sum(weight) AS product_rating,
       rank() OVER (ORDER BY total_sold DESC) AS sales_rank
FROM dim_shop
LEFT JOIN (
    SELECT *, CASE WHEN review_count > 0 AND isfinite(rating) THEN review_count END AS weight
    FROM fact_product
) USING (shop_id)
GROUP BY shop_id, shop_name, avg_rating_point, total_follower
