-- uses: requested_ids
WITH unknown AS (
    SELECT series_id AS typed, unnest(range(1, length(series_id) + 2)) AS i
    FROM requested_ids ANTI JOIN series_catalog USING (series_id)
), known AS (
    SELECT series_id AS id, title, unnest(range(1, length(series_id) + 2)) AS j FROM series_catalog
)
SELECT typed AS unknown_id, id AS series_id, 'insert' AS edit, title
FROM unknown JOIN known ON typed = id[:j - 1] || id[j + 1:]
UNION SELECT typed, id, 'delete', title FROM unknown JOIN known ON id = typed[:i - 1] || typed[i + 1:]
UNION SELECT typed, id, 'swap', title
FROM unknown JOIN known ON id = typed[:i - 1] || typed[i + 1] || typed[i] || typed[i + 2:]
UNION SELECT typed, id, 'replace', title
FROM unknown JOIN known
    ON i = j AND length(typed) = length(id) AND typed[:i - 1] || typed[i + 1:] = id[:j - 1] || id[j + 1:]
