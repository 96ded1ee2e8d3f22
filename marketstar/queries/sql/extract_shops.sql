-- uses: crawled_shops
SELECT * FROM crawled_shops
