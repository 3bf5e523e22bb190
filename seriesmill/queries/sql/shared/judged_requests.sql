-- Each request once, with the reason to reject its ID as typed.
SELECT DISTINCT *,
    CASE
        WHEN series_id IS NULL THEN 'missing'
        WHEN series_id = '' THEN 'empty'
        WHEN length(series_id) > 100 THEN 'too_long'
        WHEN regexp_full_match(series_id, '[\t-\r\x{85}\pZ]+') THEN 'blank'
        WHEN NOT regexp_full_match(translate(series_id, '_-', ''), '[\pL\pN]+') THEN 'bad_characters'
    END AS reason
FROM fetch_requests
