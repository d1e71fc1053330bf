-- Holds for benchmark items of five words or more.
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D[:punct:]]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest(list_transform(range(1, len(words) - 3), lambda n: array_to_string(words[n:n + 4], ' '))) AS shingle
    FROM worded
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), contained AS (
    SELECT id AS doc_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING 2 * count(*) >= size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    coalesce(max(share), 0)::DOUBLE AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
