-- uses: enriched, daily_brands, crawled_shops
SELECT valid.* EXCLUDE (brand_name), daily_brands.brand_name, shops.shop_name,
       CASE WHEN place > 1 AND record IS NOT DISTINCT FROM first_record THEN 'repeat'
            WHEN place > 1 THEN 'key_conflict'
            WHEN daily_brands.brand_id IS NULL THEN 'unknown_brand'
            WHEN valid.shop_id IS NOT NULL AND shops.shop_id IS NULL THEN 'unknown_shop'
       END AS reason
FROM (
    SELECT *, row_number() OVER listed AS place, first_value(record) OVER listed AS first_record
    FROM (
        SELECT *, (product_name, brand_id, original_price, discount, price, discount_percent,
                   rating, review_count, quantity_sold, shop_id, date_id) AS record
        FROM enriched
        WHERE brand_id IS NOT NULL AND length(product_name) <= 250
    )
    WINDOW listed AS (PARTITION BY as_of, product_id ORDER BY category, page_no, item_position)
) AS valid
LEFT JOIN daily_brands USING (as_of, brand_id)
LEFT JOIN (
    SELECT * FROM crawled_shops WHERE length(shop_name) <= 40 AND avg_rating_point IS NOT NULL
) AS shops USING (as_of, shop_id)
