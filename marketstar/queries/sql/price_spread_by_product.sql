SELECT product_name, count(*) AS offers, count(DISTINCT shop_id) AS shops, min(price) AS min_price,
       median(price::DOUBLE) AS median_price, max(price) AS max_price,
       first(shop_id ORDER BY price, shop_id) AS cheapest_shop_id,
       (max(price) - min(price)) / min(price) AS spread
FROM fact_product
WHERE price > 0 AND shop_id IS NOT NULL
GROUP BY product_name
HAVING shops > 1
