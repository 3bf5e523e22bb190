-- Each validly requested ID once.
-- uses: valid_requests
SELECT DISTINCT series_id FROM valid_requests
