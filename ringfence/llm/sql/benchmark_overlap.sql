WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, size,
           unnest([array_to_string(words[first : first + size - 1], ' ') FOR first IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, least(10, len(words)) AS size FROM worded WHERE is_item AND len(words) > 0)
), runs AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[first : first + size - 1], ' ') FOR first IN range(1, len(words) - size + 2)]) AS run
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (size, run))
    GROUP BY id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
