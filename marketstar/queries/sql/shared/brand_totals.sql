SELECT brand_name, sum(quantity_sold)::BIGINT AS total_sold, avg(quantity_sold) AS avg_sold,
       row_number() OVER (ORDER BY total_sold DESC NULLS LAST, brand_name) <= 3 AS in_set
FROM fact_product JOIN dim_brand USING (brand_id)
GROUP BY brand_name
