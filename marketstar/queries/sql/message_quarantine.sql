-- uses: messages
SELECT topic, msg_partition, msg_offset, msg_time, reason,
       octet_length(msg_value)::INT AS payload_bytes
FROM messages
WHERE reason IS NOT NULL
