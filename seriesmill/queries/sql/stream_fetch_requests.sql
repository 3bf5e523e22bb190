-- uses: judged_requests, valid_requests, stored_documents
SELECT request_id, series_id, if(pos IS NULL, 'not_found', 'ok') AS status, if(pos IS NULL, 404, 200) AS ref_code,
    title, observation_count, date AS latest_date, value AS latest_value
FROM valid_requests LEFT JOIN (FROM stored_documents WHERE pos <= 1) USING (series_id)
UNION ALL
SELECT request_id, NULL, 'invalid_request', 422, NULL, NULL, NULL, NULL FROM judged_requests WHERE reason IS NOT NULL
