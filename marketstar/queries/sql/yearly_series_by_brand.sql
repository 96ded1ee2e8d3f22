-- uses: brand_years
SELECT brand_name, cal_year, (cal_year - first_year + 1)::INT AS period_no,
       coalesce(total_sold, 0) AS total_sold, brand_years.cal_year IS NULL AS filled
FROM (
    SELECT *, unnest(range(first_year, (SELECT max(cal_year) FROM brand_years)))::INT AS cal_year
    FROM (SELECT brand_name, min(cal_year) AS first_year FROM brand_years GROUP BY brand_name)
)
LEFT JOIN brand_years USING (brand_name, cal_year)
