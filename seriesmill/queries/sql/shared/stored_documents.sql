-- Every catalog series with its latest 100 current rows; pos 0 stands for none.
-- uses: current_rows
SELECT series_id, coalesce(pos, 0) AS pos, reported_id, title, units, frequency, seasonal_adjustment,
    count(date) OVER (PARTITION BY series_id) AS observation_count, date, value
FROM series_catalog LEFT JOIN (FROM current_rows WHERE pos <= 100) USING (series_id)
