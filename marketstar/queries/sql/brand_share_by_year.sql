-- uses: brand_years
SELECT cal_year, brand_rank, CASE WHEN brand_rank = 4 THEN 'Others' ELSE min(brand_name) END AS label,
       sum(total_sold)::BIGINT AS total_sold,
       sum(total_sold) / nullif(sum(sum(total_sold)) OVER (PARTITION BY cal_year), 0) AS share
FROM (
    SELECT *, least(4, row_number() OVER (
        PARTITION BY cal_year ORDER BY total_sold DESC NULLS LAST, brand_name))::INT AS brand_rank
    FROM brand_years
)
GROUP BY cal_year, brand_rank
