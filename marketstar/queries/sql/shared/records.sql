-- uses: field_values
SELECT source, row_id, flaw, record_id,
       v['product_id']::BIGINT AS product_id, v['product_name'] AS product_name,
       v['brand_id']::BIGINT AS brand_id, v['original_price']::BIGINT AS original_price,
       v['discount']::BIGINT AS discount, v['price']::BIGINT AS price,
       v['discount_percent']::DOUBLE AS discount_percent, v['rating']::DOUBLE AS rating,
       v['review_count']::BIGINT AS review_count, v['quantity_sold']::BIGINT AS quantity_sold,
       v['shop_id']::BIGINT AS shop_id, v['date_id']::BIGINT AS date_id,
       v['brand_name'] AS brand_name, v['shop_name'] AS shop_name,
       v['avg_rating_point']::DECIMAL(8, 4) AS avg_rating_point,
       v['days_since_joined']::INT AS days_since_joined,
       v['total_follower']::BIGINT AS total_follower, v['cal_date']::DATE AS cal_date,
       v['cal_day']::INT AS cal_day, v['cal_month']::INT AS cal_month,
       v['cal_year']::INT AS cal_year, v['month_name'] AS month_name,
       v['cal_quarter']::INT AS cal_quarter, v['days_ago']::INT AS days_ago,
       label, coalesce(price, total_follower, days_ago) AS amount
FROM (
    SELECT source, row_id, map(list(name), list(value)) AS v,
           (max(value) FILTER (field_no = 1))::BIGINT AS record_id,
           max(value) FILTER (field_no = 2) AS label,
           CASE WHEN bool_or(text IS NOT NULL AND value IS NULL) THEN 'bad_type'
                WHEN bool_or(required AND value IS NULL) THEN 'missing_value'
                WHEN bool_or(type = 'TEXT' AND length(value) > upper_limit) THEN 'too_long'
           END AS flaw
    FROM field_values
    GROUP BY source, row_id
)
