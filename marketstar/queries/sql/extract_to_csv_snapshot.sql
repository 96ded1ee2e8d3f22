-- uses: crawled_records
SELECT as_of, topic || '.csv' AS file_name, count(*) AS row_count,
       count(DISTINCT record_id) AS distinct_ids, min(record_id) AS min_id,
       max(record_id) AS max_id, coalesce(sum(length(name)), 0)::BIGINT AS text_chars
FROM crawled_records
GROUP BY as_of, topic
