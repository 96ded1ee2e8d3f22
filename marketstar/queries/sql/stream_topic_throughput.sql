SELECT topic, to_timestamp(epoch_us(msg_time) // 600000000 * 600) AS window_start,
       count(*) AS messages, count(*) FILTER (size = 0) AS empty_messages,
       sum(size)::BIGINT AS payload_bytes, max(size)::INT AS max_bytes
FROM (
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_time,
           coalesce(octet_length(msg_value), 0) AS size
    FROM topic_messages
)
GROUP BY topic, window_start
