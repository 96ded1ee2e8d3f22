-- uses: profiles
SELECT shop_id, last(shop_name ORDER BY as_of) AS shop_name, min(as_of) AS first_seen,
       max(as_of) AS last_seen, count(*) AS observations,
       last(total_follower ORDER BY as_of) - first(total_follower ORDER BY as_of) AS follower_change,
       last(review_count ORDER BY as_of) - first(review_count ORDER BY as_of) AS review_change,
       last(avg_rating_point ORDER BY as_of) - first(avg_rating_point ORDER BY as_of)
           AS rating_change,
       count(DISTINCT profiles.shop_name) AS name_count
FROM profiles
GROUP BY shop_id
HAVING count(*) > 1
