SELECT *, CASE WHEN len(fields) <> CASE topic WHEN 'Product' THEN 12 WHEN 'Brand' THEN 2
                                              WHEN 'Shop' THEN 6 ELSE 8 END
               THEN 'malformed' END AS fault
FROM (
    SELECT line_id, snapshot_id, file_name, line_no, replace(file_name, '.csv', '') AS topic,
           [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS content FROM snapshot_lines)
    WHERE file_name IN ('Product.csv', 'Brand.csv', 'Shop.csv', 'Date.csv')
      AND line_no > 1 AND content <> ''
)
