-- uses: points
SELECT series_id, grain, date_trunc(grain, obs_date)::DATE AS period_start, count(*) AS point_count,
    avg(value) AS mean, min(value) AS low, max(value) AS high, arg_max(value, obs_date) AS closing_value
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM points)
GROUP BY ALL
