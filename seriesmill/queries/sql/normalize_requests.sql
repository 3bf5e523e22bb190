-- uses: tidied_requests
SELECT request_id, series_id, coalesce(series_id, '') = '' AS is_blank, series_id IS DISTINCT FROM typed AS changed
FROM tidied_requests
