-- uses: details
WITH observed AS (
    SELECT product_id, sum(n)::BIGINT AS observations, min(day) AS earliest, max(day) AS latest,
           (max(day) - min(day))::INT AS drift_days, first(day ORDER BY n DESC, day) AS likeliest
    FROM (
        SELECT product_id, as_of - day_ago_created AS day, count(*) AS n
        FROM details WHERE day_ago_created IS NOT NULL GROUP BY ALL
    )
    GROUP BY product_id
)
SELECT observed.*, cal_date AS stored_date
FROM observed LEFT JOIN fact_product USING (product_id) LEFT JOIN dim_date USING (date_id)
WHERE drift_days > 0 OR cal_date <> likeliest
