-- Each payload once, with its list and the reason to reject its envelope.
SELECT *,
    CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN kind NOT IN ('metadata', 'observations') THEN 'unknown_kind'
        WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN kind = 'metadata' AND coalesce(listed::VARCHAR, 'null') IN ('null', '[]') THEN 'no_series'
        WHEN listed IS NULL THEN 'missing_key'
        WHEN json_type(listed) <> 'ARRAY' THEN 'not_a_list'
    END AS reason
FROM (
    SELECT DISTINCT *,
        CASE WHEN json_valid(body) THEN body END AS parsed,
        json_extract(parsed, if(kind = 'metadata', '$.seriess', '$.observations')) AS listed
    FROM source_payloads
)
