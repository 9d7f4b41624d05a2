-- Every two documents that share a shingle are compared, and links are followed to the end.
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT one_id, other_id
    FROM shared JOIN sizes one ON one.doc_id = one_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * n >= 85 * (one.n_shingles + other.n_shingles - n)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other_id FROM reachable JOIN links ON one_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
