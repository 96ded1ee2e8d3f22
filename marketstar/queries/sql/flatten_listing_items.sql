-- uses: items
SELECT * FROM items
