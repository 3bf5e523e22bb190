WITH RECURSIVE links AS (
    SELECT series_id AS old_id, reported_id AS new_id FROM series_catalog WHERE reported_id NOT IN ('', series_id)
), walks AS (
    SELECT series_id, series_id AS reached, [series_id] AS path FROM series_catalog
    UNION ALL
    SELECT series_id, new_id, list_append(path, new_id)
    FROM walks JOIN links ON reached = old_id
    WHERE NOT list_contains(path, new_id)
)
SELECT series_id,
    CASE
        WHEN reached IS NULL THEN 'loop'
        WHEN reached IN (SELECT series_id FROM series_catalog) THEN 'resolved'
        ELSE 'dangling'
    END AS status,
    reached AS final_id, (len(path) - 1)::INT AS hops
FROM series_catalog LEFT JOIN (FROM walks ANTI JOIN links ON reached = old_id) USING (series_id)
