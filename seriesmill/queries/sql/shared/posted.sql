-- Each summary request once, as invalid, generic, series or broken.
SELECT summary_id,
    CASE
        WHEN json_type(parsed, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'invalid'
        WHEN NOT (json_exists(parsed, '$.data.series_info') AND json_exists(parsed, '$.data.observations'))
            THEN 'generic'
        WHEN json_type(parsed, '$.data.series_info') = 'OBJECT'
            AND json_type(parsed, '$.data.observations') = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(parsed, '$.data.observations[*]')[:10]) THEN 'series'
        ELSE 'broken'
    END AS class
FROM (SELECT DISTINCT summary_id, CASE WHEN json_valid(body) THEN body END AS parsed FROM summary_requests)
