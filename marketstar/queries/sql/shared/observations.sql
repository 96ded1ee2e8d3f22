-- uses: items
SELECT *
FROM items
QUALIFY row_number() OVER (
    PARTITION BY as_of, product_id ORDER BY category, page_no, item_position) = 1
