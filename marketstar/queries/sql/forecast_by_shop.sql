WITH RECURSIVE totals AS (
    SELECT shop_id, cal_year, sum(quantity_sold)::DOUBLE AS sold
    FROM fact_product JOIN dim_date USING (date_id)
    GROUP BY shop_id, cal_year
), series AS (
    SELECT shop_id, list(coalesce(sold, 0) ORDER BY cal_year) AS y, count(*)::INT AS n,
           max(cal_year) + 1 AS forecast_year
    FROM (
        SELECT shop_id, unnest(range(first_year, (SELECT max(cal_year) FROM totals)))::INT AS cal_year
        FROM (SELECT shop_id, min(cal_year) AS first_year FROM totals GROUP BY shop_id)
        WHERE shop_id IS NOT NULL
    )
    LEFT JOIN totals USING (shop_id, cal_year)
    GROUP BY shop_id
), steps (shop_id, y, n, alpha, beta, t, level, trend, squares) AS (
    SELECT shop_id, y, n, a / 10, b / 10, 2, y[2], CASE WHEN b = 0 THEN 0 ELSE y[2] - y[1] END,
           0::DOUBLE
    FROM (
        SELECT *, unnest(range(a + 1)) AS b
        FROM (SELECT *, unnest(range(1, 10)) AS a FROM series WHERE n >= 4)
    )
    UNION ALL
    SELECT shop_id, y, n, alpha, beta, t + 1, level + trend + alpha * e, trend + beta * e,
           squares + e * e
    FROM (SELECT *, y[t + 1] - level - trend AS e FROM steps WHERE t < n)
), best AS (
    SELECT shop_id, alpha, beta, level + trend AS fitted, squares / (n - 2) AS v,
           CASE WHEN beta = 0 THEN 1 ELSE 2 END AS k
    FROM steps
    WHERE t = n
    QUALIFY row_number() OVER (
        PARTITION BY shop_id
        ORDER BY round((n - 2) * ln(greatest(v, 1e-12)) + 2 * k, 9), k, alpha, beta) = 1
)
SELECT shop_id, forecast_year, n AS periods, alpha, beta,
       round(coalesce(fitted, y[n]), 6) AS estimate,
       round(fitted - 1.959964 * sqrt(v), 6) AS lower_bound,
       round(fitted + 1.959964 * sqrt(v), 6) AS upper_bound
FROM series LEFT JOIN best USING (shop_id)
