-- uses: payloads, records
-- `row_id` rises with the order of messages.
SELECT *, coalesce(fault, flaw) AS reason
FROM payloads
LEFT JOIN (SELECT * FROM records WHERE source = 'message') USING (row_id)
