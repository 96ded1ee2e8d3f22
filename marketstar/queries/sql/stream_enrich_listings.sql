-- uses: all_items, all_details
SELECT all_items.response_id AS listing_response_id, item_position,
       all_details.response_id AS detail_response_id, as_of, product_id, price, brand_id,
       current_seller_id
FROM all_items JOIN all_details USING (as_of, product_id)
WHERE abs(epoch_us(all_items.fetched_at) - epoch_us(all_details.fetched_at)) <= 12 * 3600000000
