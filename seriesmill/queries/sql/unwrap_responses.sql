SELECT response_id, form IN ('string', 'summary', 'whole') AS ok, form,
    CASE form
        WHEN 'unreadable' THEN NULL
        WHEN 'string' THEN parsed ->> '$'
        WHEN 'summary' THEN parsed ->> '$.summary'
        WHEN 'detail' THEN parsed ->> '$.detail'
        WHEN 'status' THEN 'HTTP error! status: ' || http_status
        ELSE body
    END AS content
FROM (
    SELECT DISTINCT *,
        CASE WHEN json_valid(body) THEN body END AS parsed,
        CASE
            WHEN http_status NOT BETWEEN 200 AND 299 THEN CASE
                WHEN json_type(parsed, '$.detail') = 'VARCHAR' AND (parsed ->> '$.detail') <> '' THEN 'detail'
                WHEN json_type(parsed, '$.detail') IN ('ARRAY', 'OBJECT') THEN 'fields'
                ELSE 'status'
            END
            WHEN parsed IS NULL THEN 'unreadable'
            WHEN endpoint <> 'summarize' THEN 'whole'
            WHEN json_type(parsed) = 'VARCHAR' THEN 'string'
            WHEN json_type(parsed, '$.summary') = 'VARCHAR' AND (parsed ->> '$.summary') <> '' THEN 'summary'
            ELSE 'whole'
        END AS form
    FROM api_responses
)
