SELECT product_id, 'price_mismatch' AS rule, shop_id, price::DOUBLE AS observed,
       (original_price::HUGEINT - discount)::DOUBLE AS expected
FROM fact_product WHERE price <> original_price::HUGEINT - discount
UNION ALL
SELECT product_id, 'percent_mismatch', shop_id, discount_percent,
       100 * discount::DOUBLE / original_price AS percent
FROM fact_product
WHERE original_price > 0 AND NOT isnan(discount_percent) AND abs(discount_percent - percent) > 1
UNION ALL
SELECT product_id, 'price_not_positive', shop_id, price, NULL FROM fact_product WHERE price <= 0
UNION ALL
SELECT product_id, 'rating_out_of_range', shop_id, rating, NULL
FROM fact_product WHERE NOT isnan(rating) AND rating NOT BETWEEN 0 AND 5
