-- uses: judged_items, daily_brands
WITH products AS (
    SELECT DISTINCT ON (product_id) brand_id, quantity_sold
    FROM (
        SELECT product_id, brand_id, quantity_sold, as_of FROM judged_items WHERE place = 1
        UNION ALL
        SELECT product_id, brand_id, quantity_sold, NULL FROM fact_product
    )
    ORDER BY product_id, as_of DESC NULLS LAST
), brands AS (
    SELECT DISTINCT ON (brand_id) brand_id, brand_name
    FROM (SELECT * FROM daily_brands UNION ALL SELECT NULL, * FROM dim_brand)
    ORDER BY brand_id, as_of DESC NULLS LAST
)
SELECT brand_name, count(*) AS products, sum(quantity_sold)::BIGINT AS total_sold,
       avg(quantity_sold) AS avg_sold
FROM products JOIN brands USING (brand_id)
GROUP BY brand_name
