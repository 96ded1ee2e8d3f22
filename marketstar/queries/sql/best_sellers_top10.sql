-- uses: product_totals
SELECT *, row_number() OVER (ORDER BY total_sold DESC NULLS LAST, product_name)::INT AS sales_rank
FROM product_totals
QUALIFY sales_rank <= 10
