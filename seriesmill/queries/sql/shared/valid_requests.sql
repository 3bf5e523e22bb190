-- The requests with a valid ID, upper-cased.
-- uses: judged_requests
SELECT request_id, upper(series_id) AS series_id, account_id, requested_at FROM judged_requests WHERE reason IS NULL
