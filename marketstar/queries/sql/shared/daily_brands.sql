-- uses: enriched
SELECT as_of, brand_id, brand_name
FROM enriched
WHERE brand_id IS NOT NULL AND length(brand_name) <= 20
QUALIFY row_number() OVER (
    PARTITION BY as_of, brand_id ORDER BY category, page_no, item_position) = 1
