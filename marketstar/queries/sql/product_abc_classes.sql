-- uses: product_totals
SELECT product_name, total_sold, sales_rank, so_far / all_sold AS cumulative_share,
       CASE WHEN (so_far - total_sold) * 100 < all_sold * 80 THEN 'A'
            WHEN (so_far - total_sold) * 100 < all_sold * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best AS sales_rank, sum(total_sold) OVER best AS so_far,
           sum(total_sold) OVER () AS all_sold
    FROM product_totals
    WHERE total_sold > 0
    WINDOW best AS (ORDER BY total_sold DESC, product_name)
)
