-- uses: all_details
SELECT * EXCLUDE (response_id, fetched_at, is_current) FROM all_details WHERE is_current
