-- uses: product_totals
SELECT *, row_number() OVER (ORDER BY total_sold DESC, product_name) AS sales_rank
FROM product_totals
WHERE total_sold BETWEEN 550 AND 16715
