SELECT * FROM (VALUES
    ('Product', 1, 'productID', 'product_id', 'BIGINT', true, 999999999999999),
    ('Product', 2, 'product_name', 'product_name', 'TEXT', true, 250),
    ('Product', 3, 'brandID', 'brand_id', 'BIGINT', true, 9999999999),
    ('Product', 4, 'original_price', 'original_price', 'BIGINT', false, 2147483647),
    ('Product', 5, 'discount', 'discount', 'BIGINT', false, 2147483647),
    ('Product', 6, 'price', 'price', 'BIGINT', false, 2147483647),
    ('Product', 7, 'discount_percent', 'discount_percent', 'DOUBLE', false, NULL),
    ('Product', 8, 'rating', 'rating', 'DOUBLE', false, NULL),
    ('Product', 9, 'review_count', 'review_count', 'BIGINT', false, 32767),
    ('Product', 10, 'quantity_sold', 'quantity_sold', 'BIGINT', false, 32767),
    ('Product', 11, 'shopID', 'shop_id', 'BIGINT', false, 2147483647),
    ('Product', 12, 'dateID', 'date_id', 'BIGINT', false, 2147483647),
    ('Brand', 1, 'brandID', 'brand_id', 'BIGINT', true, 9999999999),
    ('Brand', 2, 'brand_name', 'brand_name', 'TEXT', true, 20),
    ('Shop', 1, 'Shop_ID', 'shop_id', 'BIGINT', true, 2147483647),
    ('Shop', 2, 'shopName', 'shop_name', 'TEXT', true, 40),
    ('Shop', 3, 'avg_rating_point', 'avg_rating_point', 'DECIMAL', true, NULL),
    ('Shop', 4, 'days_since_joined', 'days_since_joined', 'INT', false, 2147483647),
    ('Shop', 5, 'review_count', 'review_count', 'BIGINT', false, 2147483647),
    ('Shop', 6, 'total_follower', 'total_follower', 'BIGINT', false, 2147483647),
    ('Date', 1, 'dateID', 'date_id', 'BIGINT', true, 2147483647),
    ('Date', 2, 'date', 'cal_date', 'DATE', true, NULL),
    ('Date', 3, 'day', 'cal_day', 'INT', true, 2147483647),
    ('Date', 4, 'month', 'cal_month', 'INT', true, 2147483647),
    ('Date', 5, 'year', 'cal_year', 'INT', true, 2147483647),
    ('Date', 6, 'month_name', 'month_name', 'TEXT', false, 12),
    ('Date', 7, 'quarter', 'cal_quarter', 'INT', false, 32767),
    ('Date', 8, 'days_ago', 'days_ago', 'INT', false, 2147483647)
) AS fields (topic, field_no, wire, name, type, required, upper_limit)
