-- uses: crawled_products
SELECT * FROM crawled_products
