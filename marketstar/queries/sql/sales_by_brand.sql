-- uses: brand_totals
SELECT brand_name, total_sold, avg_sold FROM brand_totals WHERE total_sold BETWEEN 1000 AND 30262
