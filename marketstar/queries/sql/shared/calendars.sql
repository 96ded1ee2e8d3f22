SELECT as_of, n + 1 AS date_id, cal_date, day(cal_date)::INT AS cal_day,
       month(cal_date)::INT AS cal_month, year(cal_date)::INT AS cal_year,
       monthname(cal_date) AS month_name, quarter(cal_date)::INT AS cal_quarter,
       (as_of - cal_date)::INT AS days_ago
FROM (
    SELECT *, DATE '2018-01-01' + n::INT AS cal_date
    FROM (
        SELECT as_of, unnest(range(as_of - DATE '2018-01-01' + 1)) AS n
        FROM (SELECT DISTINCT as_of FROM listing_responses)
    )
)
