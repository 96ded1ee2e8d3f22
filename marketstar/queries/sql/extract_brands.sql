-- uses: crawled_brands
SELECT * FROM crawled_brands
