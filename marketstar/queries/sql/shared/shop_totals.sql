SELECT shop_name, count(DISTINCT dim_shop.shop_id) AS shops,
       sum(quantity_sold)::BIGINT AS total_sold,
       shop_name IS NOT NULL AND row_number() OVER (
           ORDER BY shop_name IS NULL, total_sold DESC NULLS LAST, shop_name) <= 3 AS in_set,
       CASE WHEN in_set THEN shop_name ELSE 'Others' END AS label
FROM fact_product LEFT JOIN dim_shop USING (shop_id)
GROUP BY shop_name
