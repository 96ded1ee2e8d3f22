SELECT *, count(*) OVER (PARTITION BY key_name, missing_id) AS facts_affected
FROM (
    SELECT product_id, 'brand_id' AS key_name, brand_id AS missing_id, quantity_sold
    FROM fact_product ANTI JOIN dim_brand USING (brand_id)
    UNION ALL
    SELECT product_id, 'shop_id', shop_id, quantity_sold
    FROM fact_product ANTI JOIN dim_shop USING (shop_id)
    UNION ALL
    SELECT product_id, 'date_id', date_id, quantity_sold
    FROM fact_product ANTI JOIN dim_date USING (date_id)
)
WHERE missing_id IS NOT NULL
