-- uses: crawled_records
SELECT * EXCLUDE (name) FROM crawled_records
