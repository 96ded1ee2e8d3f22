-- uses: payloads, wire_fields
SELECT topic, field_name, wire IS NOT NULL AS expected, count(*) AS present,
       any_value(objects) - count(*) AS absent, min(msg_time) AS first_seen,
       max(msg_time) AS last_seen
FROM (
    SELECT *, unnest(list_distinct(json_keys(payload))) AS field_name
    FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS objects FROM payloads WHERE fault IS NULL)
)
LEFT JOIN (SELECT topic, wire, wire AS field_name FROM wire_fields) USING (topic, field_name)
GROUP BY topic, field_name, wire
