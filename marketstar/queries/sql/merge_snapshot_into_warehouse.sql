-- uses: lines
WITH winners AS (
    SELECT product_id, product_name, brand_id, original_price, discount, price, discount_percent,
           rating, review_count, quantity_sold, shop_id, date_id
    FROM lines
    WHERE topic = 'Product' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_id DESC, line_id) = 1
)
SELECT winners.*,
       CASE WHEN fact_product.product_id IS NULL THEN 'inserted'
            WHEN winners IS NOT DISTINCT FROM fact_product THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM winners LEFT JOIN fact_product ON fact_product.product_id = winners.product_id
UNION ALL
SELECT *, 'untouched' FROM fact_product ANTI JOIN winners USING (product_id)
