SELECT brand_name,
       CASE WHEN NOT isnan(discount_percent) AND discount_percent BETWEEN 0 AND 100
            THEN least(floor(discount_percent / 10) * 10, 90)::INT END AS band_from,
       count(*) AS products, sum(quantity_sold)::BIGINT AS total_sold, avg(quantity_sold) AS avg_sold,
       total_sold / nullif(sum(sum(quantity_sold)) OVER (PARTITION BY brand_name), 0) AS share
FROM fact_product JOIN dim_brand USING (brand_id)
GROUP BY brand_name, band_from
