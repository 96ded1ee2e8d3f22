WITH brands AS (
    SELECT * FROM dim_brand WHERE abs(brand_id) < 1e10 AND length(brand_name) <= 20
), shops AS (
    SELECT * FROM dim_shop
    WHERE length(shop_name) <= 40 AND least(shop_id, review_count, total_follower) >= -2147483648
      AND greatest(shop_id, review_count, total_follower) <= 2147483647
), dates AS (
    SELECT * FROM dim_date
    WHERE date_id BETWEEN -2147483648 AND 2147483647 AND coalesce(length(month_name), 0) <= 12
      AND coalesce(cal_quarter, 0) BETWEEN -32768 AND 32767
), facts AS (
    SELECT * FROM fact_product
    WHERE abs(product_id) < 1e15 AND length(product_name) <= 250
      AND least(original_price, discount, price, 0) >= -2147483648
      AND greatest(original_price, discount, price, 0) <= 2147483647
      AND least(review_count, quantity_sold, 0) >= -32768
      AND greatest(review_count, quantity_sold, 0) <= 32767
)
SELECT facts.*, brand_name, shop_name, avg_rating_point, cal_date, cal_year
FROM facts
JOIN brands USING (brand_id)
LEFT JOIN shops USING (shop_id)
LEFT JOIN dates USING (date_id)
WHERE (facts.shop_id IS NULL OR shop_name IS NOT NULL)
  AND (facts.date_id IS NULL OR cal_date IS NOT NULL)
