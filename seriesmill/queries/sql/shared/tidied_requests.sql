-- Each request once, with its ID trimmed and upper-cased.
SELECT DISTINCT request_id, series_id AS typed,
    upper(regexp_replace(series_id, '^[\t-\r\x{FEFF}\pZ]+|[\t-\r\x{FEFF}\pZ]+$', '', 'g')) AS series_id
FROM fetch_requests
