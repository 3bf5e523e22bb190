-- uses: envelopes
SELECT payload_id, series_id, kind,
    CASE
        WHEN reason IS NULL THEN 'ok'
        WHEN reason IN ('no_reply', 'http_error') THEN 'source_error'
        WHEN reason = 'no_series' THEN 'not_found'
        ELSE 'bad_payload'
    END AS status,
    reason,
    if(reason IS NULL, json_array_length(listed)::INT, NULL) AS entries
FROM envelopes
