-- uses: all_items
SELECT * EXCLUDE (response_id, fetched_at, is_current) FROM all_items WHERE is_current
