SELECT brand_name, cal_year, sum(quantity_sold)::BIGINT AS total_sold
FROM fact_product JOIN dim_brand USING (brand_id) JOIN dim_date USING (date_id)
GROUP BY brand_name, cal_year
