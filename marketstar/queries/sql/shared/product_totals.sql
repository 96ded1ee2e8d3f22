SELECT product_name, sum(quantity_sold)::BIGINT AS total_sold, avg(price) AS avg_price
FROM fact_product
GROUP BY product_name
