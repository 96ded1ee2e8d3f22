-- uses: enriched
SELECT DISTINCT as_of, product_id, shop_id AS listed_seller_id, current_seller_id,
       shop_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM enriched AS other
           WHERE other.as_of = enriched.as_of AND other.current_seller_id = enriched.shop_id
       ) AS orphaned
FROM enriched
WHERE shop_id IS DISTINCT FROM current_seller_id
