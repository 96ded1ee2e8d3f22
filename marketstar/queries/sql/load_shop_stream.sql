-- uses: loaded_shops
SELECT * FROM loaded_shops
