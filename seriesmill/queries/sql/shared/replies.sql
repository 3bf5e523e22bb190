-- What the recorded source answers for each requested ID and kind.
-- uses: requested_ids, judged_payloads
SELECT series_id, kind,
    if(http_status BETWEEN 200 AND 299, 'ok', 'source_error') AS status,
    payload_id, http_status, body,
    regexp_replace(error_text, '((?i:api_key=))[A-Za-z0-9_-]+', '\1***', 'g') AS error_text,
    coalesce(outcome, 'failed') AS outcome, reason, first_bad
FROM (SELECT series_id, unnest(['metadata', 'observations']) AS kind FROM requested_ids)
LEFT JOIN (FROM judged_payloads WHERE is_newest) USING (series_id, kind)
