-- uses: shop_totals
SELECT shop_name, label, total_sold, total_sold / nullif(sum(total_sold) OVER (), 0) AS share
FROM shop_totals
