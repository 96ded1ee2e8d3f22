-- uses: loaded_products, loaded_brands
SELECT brand_name, count(*) AS products, sum(quantity_sold)::BIGINT AS total_sold,
       avg(quantity_sold) AS avg_sold
FROM loaded_products JOIN loaded_brands USING (brand_id)
GROUP BY brand_name
