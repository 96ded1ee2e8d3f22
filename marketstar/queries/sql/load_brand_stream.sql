-- uses: loaded_brands
SELECT * FROM loaded_brands
