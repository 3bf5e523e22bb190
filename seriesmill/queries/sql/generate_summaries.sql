SELECT summary_id,
    CASE WHEN detail IS NULL THEN 'ok' WHEN contains(detail, 'API key') THEN 'model_auth_error' ELSE 'model_error' END
        AS status,
    if(detail IS NULL, checksum, NULL) AS summary, detail
FROM (
    SELECT DISTINCT summary_id, md5(body) AS checksum,
        CASE checksum[1] WHEN '0' THEN 'API key refused' WHEN '1' THEN 'model busy' WHEN '2' THEN 'Empty response' END
            AS detail
    FROM summary_requests
    WHERE body <> ''
)
