-- Every window of every document is compared with every window of every item.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS length, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1),
        lambda i: array_to_string(words[i:i + 9], ' '))) AS passage
    FROM words WHERE kind = 'item' AND len(words) > 0
), document_windows AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - length + 2)) AS start, unnest(list_transform(
        range(1, len(words) - length + 2),
        lambda i: array_to_string(words[i:i + length - 1], ' '))) AS passage
    FROM words JOIN (SELECT DISTINCT length FROM item_windows) ON length <= len(words)
    WHERE kind = 'document'
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(start, start + length)) AS word
    FROM document_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits ON doc_id = id
WHERE kind = 'document'
