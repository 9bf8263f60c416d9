WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct([
        array_to_string(words[start:start + 3], ' ')
        FOR start IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)]) AS shingles
    FROM docs
), members AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS partner
    FROM members one JOIN members other USING (shingle)
    WHERE one.row_no != other.row_no
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT row_no, doc_id AS found FROM sets
    UNION
    SELECT partner, found FROM reached JOIN links USING (row_no)
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(found) FROM reached WHERE reached.row_no = sets.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE links.row_no = sets.row_no) AS n_links
FROM sets
