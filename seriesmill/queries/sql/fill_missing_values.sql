-- uses: current_rows, points
SELECT c.series_id, c.obs_date, c.value, b.value AS carried,
    coalesce(c.value, b.value + (a.value - b.value) * (c.obs_date - b.obs_date) / (a.obs_date - b.obs_date))
        AS interpolated
FROM (FROM current_rows WHERE obs_date IS NOT NULL) c
ASOF LEFT JOIN points b ON c.series_id = b.series_id AND c.obs_date >= b.obs_date
ASOF LEFT JOIN points a ON c.series_id = a.series_id AND c.obs_date <= a.obs_date
