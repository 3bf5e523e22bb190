WITH texts AS (
    SELECT is_item, id,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS wording
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0)
), passages AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS wording
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT position) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT id, item_id, unnest(range(start, start + width)) AS position
        FROM passages JOIN windows USING (width, wording)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
