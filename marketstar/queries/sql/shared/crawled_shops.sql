-- uses: enriched, profiles
SELECT profiles.*
FROM profiles
SEMI JOIN enriched ON enriched.as_of = profiles.as_of AND current_seller_id = profiles.shop_id
