-- Every window of every item is looked up at every word of every document.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT
        is_item,
        id,
        size,
        unnest(range(1, len(words) - size + 2)) AS place,
        unnest([
            array_to_string(words[first:first + size - 1], ' ')
            FOR first IN range(1, len(words) - size + 2)
        ]) AS phrase
    FROM split, sizes
    WHERE NOT is_item OR size = least(len(words), 10)
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.size)) AS word
    FROM windows AS doc
    JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
),
leaks AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hits
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(leaks.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    leaks.n_hit IS NOT NULL AS contaminated
FROM split
LEFT JOIN leaks USING (id)
WHERE NOT is_item
