-- uses: lines
SELECT line_id, file_name, record_id, first_value(line_id) OVER batch AS first_line_id,
       CASE WHEN line_id = first_line_id THEN 'first'
            WHEN record IS NOT DISTINCT FROM first_value(record) OVER batch THEN 'repeat'
            ELSE 'conflict' END AS batch_state,
       CASE topic WHEN 'Product' THEN record_id IN (SELECT product_id FROM fact_product)
                  WHEN 'Brand' THEN record_id IN (SELECT brand_id FROM dim_brand)
                  WHEN 'Shop' THEN record_id IN (SELECT shop_id FROM dim_shop)
                  ELSE record_id IN (SELECT date_id FROM dim_date) END AS in_warehouse
FROM (
    SELECT *, (label, brand_id, original_price, discount, price, discount_percent, rating,
               review_count, quantity_sold, shop_id, date_id, avg_rating_point, days_since_joined,
               total_follower, cal_day, cal_month, cal_year, month_name, cal_quarter, days_ago) AS record
    FROM lines WHERE reason IS NULL
)
WINDOW batch AS (PARTITION BY topic, record_id ORDER BY line_id)
QUALIFY batch_state <> 'first' OR in_warehouse
