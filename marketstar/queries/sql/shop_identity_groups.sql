-- uses: profiles
WITH RECURSIVE held AS (
    SELECT shop_id, shop_name FROM dim_shop
    UNION
    SELECT shop_id, shop_name FROM profiles WHERE shop_name IS NOT NULL
), reached (shop_id, other_id) AS (
    SELECT shop_id, shop_id FROM held
    UNION
    SELECT reached.shop_id, namesake.shop_id
    FROM reached
    JOIN held ON held.shop_id = other_id
    JOIN held AS namesake USING (shop_name)
)
SELECT reached.shop_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size,
       count(DISTINCT shop_name) AS group_names
FROM reached JOIN held ON held.shop_id = other_id
GROUP BY reached.shop_id
