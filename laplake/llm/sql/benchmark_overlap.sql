-- Rows are told apart by their number, since ids may repeat.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[start:start + width - 1], ' ')
        FOR start IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE len(words) > 0
), stretches AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[place:place + width - 1], ' ')
        FOR place IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
), hit_words AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM stretches JOIN windows USING (width, phrase)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
