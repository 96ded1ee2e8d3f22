SELECT product_id, row_number() OVER (ORDER BY product_id) AS row_no,
       * EXCLUDE (product_id) REPLACE (nullif(product_name, '') AS product_name)
FROM fact_product
