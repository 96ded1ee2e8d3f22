-- uses: shop_totals
SELECT in_set, sum(total_sold)::BIGINT AS total_sold,
       sum(total_sold) / nullif(sum(sum(total_sold)) OVER (), 0) AS share
FROM shop_totals
GROUP BY in_set
