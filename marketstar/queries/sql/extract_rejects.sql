-- uses: items, enriched, judged_items
SELECT as_of, category, page_no, item_position, items.product_id,
       CASE WHEN enriched.product_id IS NULL THEN 'no_detail'
            WHEN judged_items.product_id IS NULL THEN 'invalid' ELSE reason END AS reason
FROM items
LEFT JOIN enriched USING (as_of, category, page_no, item_position)
LEFT JOIN judged_items USING (as_of, category, page_no, item_position)
WHERE judged_items.product_id IS NULL OR judged_items.reason IS NOT NULL
