-- uses: wire_fields, payloads, split_lines
-- One row per field of every message and line. `value` is the text if that fits the type.
SELECT *,
       CASE WHEN CASE type
                WHEN 'TEXT' THEN is_string
                WHEN 'DATE' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                                 AND try_cast(text AS DATE) IS NOT NULL
                WHEN 'DOUBLE' THEN is_number
                WHEN 'DECIMAL' THEN is_number AND try_cast(text AS DECIMAL(8, 4)) IS NOT NULL
                WHEN 'INT' THEN is_whole AND try_cast(text AS INT) IS NOT NULL
                ELSE is_whole AND try_cast(text AS BIGINT) IS NOT NULL END
            THEN text END AS value
FROM (
    SELECT * REPLACE (CASE WHEN text <> 'NaN' OR type IN ('TEXT', 'DATE') THEN text END AS text),
           regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
           is_number AND try_cast(text AS DOUBLE) % 1 = 0 AS is_whole
    FROM (
        SELECT 'message' AS source, row_id, wire_fields.*, payload ->> wire AS text,
               json_type(payload -> wire) = 'VARCHAR' AS is_string
        FROM (SELECT * FROM payloads WHERE fault IS NULL) JOIN wire_fields USING (topic)
        UNION ALL
        SELECT 'line', line_id, wire_fields.*, fields[field_no], true
        FROM split_lines JOIN wire_fields USING (topic)
        WHERE fault IS NULL
    )
)
