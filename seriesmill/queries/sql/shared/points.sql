-- The current rows with a real date and a number.
-- uses: current_rows
SELECT series_id, obs_date, value FROM current_rows WHERE obs_date IS NOT NULL AND value IS NOT NULL
