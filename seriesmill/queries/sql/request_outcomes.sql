-- uses: judged_requests, replies
WITH failures AS (
    SELECT series_id, kind AS stage, payload_id,
        CASE outcome WHEN 'failed' THEN 'source_error' WHEN 'empty' THEN 'not_found' ELSE 'bad_payload' END AS status,
        CASE
            WHEN outcome = 'failed' THEN 500
            WHEN kind = 'observations' AND (reason = 'not_a_list' OR NOT json_exists(first_bad, '$.value')) THEN 500
            ELSE 404
        END AS ref_code
    FROM replies
    WHERE outcome <> 'sound'
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY kind) = 1
)
SELECT request_id, series_id, coalesce(status, 'ok') AS status, coalesce(ref_code, 200) AS ref_code, stage, payload_id
FROM valid_requests LEFT JOIN failures USING (series_id)
UNION ALL
SELECT request_id, NULL, 'invalid_request', 422, 'request', NULL FROM judged_requests WHERE reason IS NOT NULL
