SELECT ['month', 'quarter', 'year', 'all'][bit_count(grouping(cal_year, cal_quarter, cal_month)) + 1]
           AS grain,
       cal_year, cal_quarter, cal_month, count(*) AS products,
       sum(quantity_sold)::BIGINT AS total_sold, avg(price) AS avg_price
FROM fact_product LEFT JOIN dim_date USING (date_id)
GROUP BY ROLLUP (cal_year, cal_quarter, cal_month)
HAVING count(*) > 0
