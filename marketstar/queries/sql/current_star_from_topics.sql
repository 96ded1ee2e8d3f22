-- uses: loaded_products, loaded_brands, loaded_shops, loaded_dates
SELECT product_id, price, quantity_sold, brand_name, shop_name, cal_date,
       CASE WHEN brand_name IS NULL THEN 'brand'
            WHEN shop_id IS NOT NULL AND shop_name IS NULL THEN 'shop'
            WHEN date_id IS NOT NULL AND cal_date IS NULL THEN 'date' END AS held_for
FROM loaded_products
LEFT JOIN loaded_brands USING (brand_id)
LEFT JOIN loaded_shops USING (shop_id)
LEFT JOIN loaded_dates USING (date_id)
