-- Every pair of documents with a common shingle is compared, and the links are followed to the end.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingled AS (
    SELECT doc_id, list_distinct([array_to_string(words[place:place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS shingles
    FROM worded),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS MATERIALIZED (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM shingled
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM shingled JOIN reached USING (doc_id) GROUP BY ALL
