WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS highest
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < highest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', highest, NULL) AS refers_to
FROM payloads
