-- uses: brand_totals
SELECT in_set, CASE WHEN in_set THEN brand_name ELSE 'Others' END AS label,
       sum(total_sold)::BIGINT AS total_sold
FROM brand_totals
GROUP BY in_set, label
