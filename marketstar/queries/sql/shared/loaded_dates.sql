-- uses: latest_messages
SELECT date_id, cal_date, cal_day, cal_month, cal_year, month_name, cal_quarter, days_ago
FROM latest_messages WHERE topic = 'Date'
UNION ALL
SELECT * FROM dim_date
WHERE date_id NOT IN (SELECT record_id FROM latest_messages WHERE topic = 'Date')
