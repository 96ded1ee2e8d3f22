-- uses: messages
SELECT *, count(*) OVER (PARTITION BY topic, record_id) AS versions
FROM messages
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY topic, record_id ORDER BY row_id DESC) = 1
