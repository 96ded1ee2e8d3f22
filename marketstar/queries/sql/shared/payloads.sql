SELECT *, row_number() OVER (ORDER BY msg_time, msg_offset, msg_partition, topic) AS row_id,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_payload'
            WHEN payload IS NULL THEN 'bad_encoding'
            WHEN NOT json_valid(payload) THEN 'bad_json'
            WHEN json_type(payload) <> 'OBJECT' THEN 'bad_json' END AS fault
FROM (
    SELECT topic, msg_partition, msg_offset, msg_time, msg_value, count(*) AS deliveries,
           try(decode(msg_value)) AS payload
    FROM topic_messages
    WHERE topic IN ('Product', 'Brand', 'Shop', 'Date')
    GROUP BY topic, msg_partition, msg_offset, msg_time, msg_value
)
