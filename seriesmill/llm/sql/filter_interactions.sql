WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, list_filter([
        if(len(words) < 200, 'A', NULL),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), fates AS (
    SELECT *, filter_order[step] AS letter, list_contains(failed, letter) AS fails,
        list_has_any(failed, string_split(left(filter_order, step - 1), '')) AS gone
    FROM judged, orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INTEGER AS step,
    count(*) FILTER (NOT fails AND NOT gone) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (failed = [letter]) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM fates
GROUP BY part, filter_order, step, letter
