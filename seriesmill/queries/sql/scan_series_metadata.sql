-- uses: replies
SELECT series_id, status, payload_id, http_status, body, error_text FROM replies WHERE kind = 'metadata'
