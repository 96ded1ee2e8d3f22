-- uses: items, details, calendars
SELECT items.*, details.brand_id, details.brand_name, details.current_seller_id,
       calendars.date_id, calendars.cal_date
FROM items
JOIN details USING (as_of, product_id)
LEFT JOIN calendars ON calendars.as_of = items.as_of AND days_ago = day_ago_created
