-- uses: current_rows
SELECT series_id, pos, count(*) OVER (PARTITION BY series_id) AS observation_count, date, value
FROM current_rows
WHERE pos <= 100
