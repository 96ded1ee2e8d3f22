-- uses: latest_messages
SELECT topic, record_id, msg_partition, msg_offset, msg_time, payload, versions
FROM latest_messages
