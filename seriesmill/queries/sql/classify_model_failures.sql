-- uses: judged_calls
SELECT call_id,
    CASE
        WHEN succeeded THEN 'ok'
        WHEN contains(upper(error_text), 'API_KEY') OR contains(error_text, 'API key')
            OR contains(lower(error_text), 'invalid') THEN 'model_auth_error'
        ELSE 'model_error'
    END AS status,
    if(succeeded, 200, 500) AS ref_code,
    if(succeeded, reply_text, NULL) AS summary,
    if(succeeded, NULL, coalesce(error_text, 'Empty response')) AS detail
FROM judged_calls
