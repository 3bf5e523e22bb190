-- uses: requested_ids
SELECT DISTINCT * FROM raw_observations SEMI JOIN requested_ids USING (series_id)
