-- uses: enriched
SELECT DISTINCT as_of, brand_id, brand_name FROM enriched WHERE brand_id IS NOT NULL
