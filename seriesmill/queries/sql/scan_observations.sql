-- uses: replies
SELECT series_id, status, payload_id, http_status, body, error_text
FROM replies SEMI JOIN (FROM replies WHERE kind = 'metadata' AND outcome = 'sound') USING (series_id)
WHERE kind = 'observations'
