-- uses: field_values
SELECT row_id AS line_id, wire AS field_name, topic || '.csv' AS file_name,
       CASE WHEN type = 'TEXT' THEN CASE WHEN length(text) > upper_limit THEN 'too_long' END
            WHEN type = 'DATE' THEN CASE WHEN value IS NULL THEN 'bad_date' END
            WHEN NOT is_number THEN 'not_number'
            WHEN type IN ('INT', 'BIGINT') AND NOT is_whole THEN 'fraction'
            WHEN value IS NULL THEN 'out_of_range'
            -- Binary integers reach one further below zero than above; digit counts don't.
            WHEN value::DOUBLE > upper_limit
              OR value::DOUBLE < -upper_limit - (upper_limit % 10 = 7)::INT THEN 'out_of_range'
       END AS rule,
       text AS raw_value
FROM field_values
WHERE source = 'line' AND text IS NOT NULL AND rule IS NOT NULL
