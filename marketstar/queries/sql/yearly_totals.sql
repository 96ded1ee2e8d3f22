SELECT cal_year, count(*) AS products, sum(quantity_sold)::BIGINT AS total_sold
FROM fact_product LEFT JOIN dim_date USING (date_id)
GROUP BY cal_year
