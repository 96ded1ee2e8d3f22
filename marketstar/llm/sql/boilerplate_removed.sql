WITH lines AS (
    SELECT doc_id, source, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), contents AS (
    SELECT *, nullif(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)), '') AS content
    FROM lines
), widespread AS (
    SELECT content, true AS goes FROM contents GROUP BY content HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text,
           count(*) AS n_lines, count(goes) AS n_removed
    FROM contents LEFT JOIN widespread USING (content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
