WITH sends AS (
    SELECT topic, CASE WHEN msg_offset IS NOT NULL THEN msg_partition END AS msg_partition,
           count(*) AS sends,
           list(DISTINCT msg_offset) FILTER (msg_offset + send_receipts.msg_partition IS NOT NULL)
               AS offsets
    FROM send_receipts GROUP BY 1, 2
), log AS (
    SELECT topic, msg_partition, count(*) AS deliveries, list(DISTINCT msg_offset) AS offsets
    FROM topic_messages GROUP BY 1, 2
)
SELECT topic, msg_partition, coalesce(sends.sends, 0) AS sends,
       coalesce(len(sends.offsets), 0) AS acknowledged, coalesce(len(log.offsets), 0) AS landed,
       acknowledged - coalesce(len(list_intersect(sends.offsets, log.offsets)), 0) AS missing,
       landed - (acknowledged - missing) AS unclaimed,
       coalesce(deliveries, 0) - landed AS redelivered,
       list_min(log.offsets) AS first_offset, list_max(log.offsets) AS last_offset
FROM sends FULL JOIN log USING (topic, msg_partition)
