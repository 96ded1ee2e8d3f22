-- uses: lines
SELECT topic, record_id, label, amount
FROM lines
WHERE coalesce(reason, '') NOT IN ('malformed', 'bad_type')
