-- uses: split_lines, records
SELECT *, coalesce(fault, flaw) AS reason
FROM split_lines
LEFT JOIN (SELECT * FROM records WHERE source = 'line') ON row_id = line_id
