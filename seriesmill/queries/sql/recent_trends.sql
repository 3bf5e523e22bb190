-- uses: current_rows
SELECT series_id, count(value)::INT AS value_count,
    max(date) FILTER (value IS NOT NULL) AS latest_date, arg_min(value, pos) AS latest_value,
    min(date) FILTER (value IS NOT NULL) AS earliest_date, arg_max(value, pos) AS earliest_value,
    latest_value - earliest_value AS change,
    change / nullif(abs(earliest_value), 0) AS relative_change,
    if(value_count > 1, regr_slope(value, -pos), NULL) AS slope,
    CASE
        WHEN slope IS NULL THEN 'insufficient_data'
        WHEN abs(slope) < 0.000049999 THEN 'flat'
        WHEN slope > 0 THEN 'up'
        ELSE 'down'
    END AS direction
FROM current_rows
WHERE pos <= 10
GROUP BY series_id
