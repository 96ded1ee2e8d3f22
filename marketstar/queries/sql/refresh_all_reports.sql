-- uses: brand_totals, shop_totals, product_totals
SELECT 'brand' AS report, brand_name AS label, total_sold
FROM brand_totals WHERE total_sold BETWEEN 1000 AND 30262
UNION ALL
SELECT 'year', cal_year::VARCHAR, sum(quantity_sold)::BIGINT
FROM fact_product JOIN dim_date USING (date_id) GROUP BY cal_year
UNION ALL
SELECT 'shop', shop_name, total_sold FROM shop_totals
UNION ALL
SELECT 'top_shops', CASE WHEN in_set THEN 'In' ELSE 'Out' END, sum(total_sold)::BIGINT
FROM shop_totals GROUP BY in_set
UNION ALL
SELECT 'product', product_name, total_sold
FROM product_totals WHERE total_sold BETWEEN 550 AND 16715
