-- uses: latest_messages
SELECT brand_id, brand_name FROM latest_messages WHERE topic = 'Brand'
UNION ALL
SELECT * FROM dim_brand
WHERE brand_id NOT IN (SELECT record_id FROM latest_messages WHERE topic = 'Brand')
