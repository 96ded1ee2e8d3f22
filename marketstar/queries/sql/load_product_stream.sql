-- uses: loaded_products
SELECT * FROM loaded_products
