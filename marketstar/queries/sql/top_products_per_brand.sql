SELECT brand_name,
       row_number() OVER (
           PARTITION BY brand_name ORDER BY sum(quantity_sold) DESC NULLS LAST, product_name
       )::INT AS sales_rank,
       product_name, sum(quantity_sold)::BIGINT AS total_sold, avg(price) AS avg_price,
       total_sold / nullif(sum(sum(quantity_sold)) OVER (PARTITION BY brand_name), 0) AS brand_share
FROM fact_product JOIN dim_brand USING (brand_id)
GROUP BY brand_name, product_name
QUALIFY sales_rank <= 10
