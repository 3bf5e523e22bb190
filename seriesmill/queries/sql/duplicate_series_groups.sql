WITH RECURSIVE described AS (
    SELECT series_id, reported_id, [
        lower(regexp_replace(coalesce(field, ''), '^[\t-\r\x{FEFF}\pZ]+|[\t-\r\x{FEFF}\pZ]+$', '', 'g'))
        FOR field IN [title, units, frequency, seasonal_adjustment]
    ] AS description
    FROM series_catalog
), links(one, other) AS (
    SELECT a.series_id, b.series_id FROM described a JOIN described b ON a.reported_id = b.series_id
    UNION SELECT a.series_id, b.series_id FROM described a JOIN described b ON a.series_id = b.reported_id
    UNION SELECT a.series_id, b.series_id FROM described a JOIN described b USING (reported_id) WHERE reported_id <> ''
    UNION SELECT a.series_id, b.series_id FROM described a JOIN described b USING (description)
    WHERE description[1] <> ''
), reach AS (
    SELECT series_id, series_id AS reached FROM series_catalog
    UNION
    SELECT series_id, other FROM reach JOIN links ON reached = one
)
SELECT series_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
