-- uses: details
SELECT product_id, as_of, day_ago_created, as_of - day_ago_created AS created_on, brand_id,
       brand_name, current_seller_id
FROM details
QUALIFY as_of = max(as_of) OVER (PARTITION BY product_id)
