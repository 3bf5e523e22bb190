-- uses: judged_requests
SELECT request_id, if(reason IS NULL, upper(series_id), series_id) AS series_id,
    if(reason IS NULL, 'ok', 'invalid_request') AS status, reason
FROM judged_requests
