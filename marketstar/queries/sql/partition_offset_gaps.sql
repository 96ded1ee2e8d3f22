SELECT topic, msg_partition, below + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - below - 1 AS gap_size,
       (SELECT count(DISTINCT sent.msg_offset) FROM send_receipts AS sent
        WHERE sent.topic = steps.topic AND sent.msg_partition = steps.msg_partition
          AND sent.msg_offset > below AND sent.msg_offset < steps.msg_offset) AS acknowledged,
       time_before, msg_time AS time_after
FROM (
    SELECT *, lag(msg_offset) OVER log AS below, lag(msg_time) OVER log AS time_before
    FROM (SELECT DISTINCT topic, msg_partition, msg_offset, msg_time FROM topic_messages)
    WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
) AS steps
WHERE msg_offset - below > 1
