-- uses: messages
SELECT topic, msg_partition, count(*) FILTER (reason IS NULL) AS loaded,
       count(reason) AS quarantined,
       count(DISTINCT record_id) FILTER (reason IS NULL) AS record_ids,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM messages
GROUP BY topic, msg_partition
