-- uses: valid_requests
SELECT series_id, count(*) AS request_count,
    min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
    'Series ''' || series_id || ''' not found' AS detail
FROM valid_requests ANTI JOIN series_catalog USING (series_id)
GROUP BY series_id
