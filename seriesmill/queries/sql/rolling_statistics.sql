-- uses: points
SELECT series_id, obs_date, (count(*) OVER recent)::INT AS window_size, avg(value) OVER recent AS mean,
    min(value) OVER recent AS low, max(value) OVER recent AS high, stddev_samp(value) OVER recent AS deviation,
    if(step_no > 1, regr_slope(value, step_no) OVER recent, NULL) AS slope
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS step_no FROM points)
WINDOW recent AS (PARTITION BY series_id ORDER BY obs_date ROWS 9 PRECEDING)
