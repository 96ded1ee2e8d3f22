-- uses: details
SELECT brand_id, brand_name, count(as_of) AS details, min(as_of) AS first_seen,
       max(as_of) AS last_seen, bool_or(as_of IS NULL) AS is_stored,
       row_number() OVER (PARTITION BY brand_id ORDER BY count(as_of) DESC, brand_name) = 1
           AS is_preferred
FROM (SELECT brand_id, brand_name, as_of FROM details UNION ALL SELECT *, NULL FROM dim_brand)
WHERE brand_id IS NOT NULL AND brand_name IS NOT NULL
GROUP BY brand_id, brand_name
QUALIFY count(*) OVER (PARTITION BY brand_id) > 1
