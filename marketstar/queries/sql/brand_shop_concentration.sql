SELECT brand_name, count(*) AS shops, sum(sold)::BIGINT AS total_sold,
       arg_min(shop_name, place) AS top_shop_name, max(share) AS top_share,
       sum(share) FILTER (place <= 3) AS top3_share, sum(share * share) AS concentration
FROM (
    SELECT brand_name, shop_name, sum(quantity_sold) AS sold,
           sold / sum(sold) OVER (PARTITION BY brand_name) AS share,
           row_number() OVER (PARTITION BY brand_name ORDER BY sold DESC, shop_name) AS place
    FROM fact_product JOIN dim_brand USING (brand_id) JOIN dim_shop USING (shop_id)
    WHERE quantity_sold > 0
    GROUP BY brand_name, shop_name
)
GROUP BY brand_name
