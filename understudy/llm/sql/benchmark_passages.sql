-- For each document, the words that lie in a ten-word window of a benchmark item, and those items.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), phrase_lists AS (
    SELECT is_item, id, width, list_transform(
        range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' ')) AS phrases
    FROM split, widths
    WHERE NOT is_item OR width = least(len(words), 10)
), phrases AS (
    SELECT is_item, id, width, unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS start
    FROM phrase_lists
), hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM phrases d JOIN phrases b USING (phrase)
    WHERE b.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
