-- uses: latest_messages
SELECT shop_id, shop_name, avg_rating_point, days_since_joined, review_count, total_follower
FROM latest_messages WHERE topic = 'Shop'
UNION ALL
SELECT * FROM dim_shop
WHERE shop_id NOT IN (SELECT record_id FROM latest_messages WHERE topic = 'Shop')
