-- uses: observations
SELECT as_of, shop_id, count(*) AS products, count(*) FILTER (rise < 0) AS resets,
       sum(greatest(rise, 0))::BIGINT AS units_sold,
       sum(greatest(rise, 0)::HUGEINT * coalesce(price, 0))::DECIMAL(38, 0) AS revenue
FROM (
    SELECT *, quantity_sold - lag(quantity_sold) OVER (PARTITION BY product_id ORDER BY as_of) AS rise
    FROM observations WHERE quantity_sold IS NOT NULL
)
WHERE rise IS NOT NULL
GROUP BY as_of, shop_id
