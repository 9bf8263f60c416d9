WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM docs
), keyed AS (
    SELECT *, coalesce(doc_id, -9223372036854775808) AS holder, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), shared AS (
    SELECT line_key, max(holder) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT holder) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (holder != keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no)
        FILTER (keeper IS NULL OR holder = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (line_key)
GROUP BY row_no, doc_id
