-- uses: field_values
SELECT line_id, snapshot_id, file_name, line_no,
       string_agg(wire, ',' ORDER BY field_no) AS missing_fields
FROM field_values JOIN snapshot_lines ON line_id = row_id
WHERE source = 'line' AND required AND text IS NULL
GROUP BY line_id, snapshot_id, file_name, line_no
