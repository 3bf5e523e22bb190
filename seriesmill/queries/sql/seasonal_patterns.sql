-- uses: points
WITH months AS (
    SELECT points.*, month(obs_date) AS season
    FROM points JOIN series_catalog USING (series_id)
    WHERE frequency = 'Monthly' AND seasonal_adjustment = 'Unadjusted' AND day(obs_date) = 1
), trends AS (
    SELECT m.series_id, m.obs_date, m.value, m.season,
        if(count(*) = 13, sum(n.value / if(abs(datediff('month', m.obs_date, n.obs_date)) = 6, 24, 12)), NULL) AS trend
    FROM months m JOIN months n ON m.series_id = n.series_id AND abs(datediff('month', m.obs_date, n.obs_date)) <= 6
    GROUP BY ALL
), effects AS (
    SELECT series_id, season, if(count(effect) OVER series = 12, effect - avg(effect) OVER series, NULL) AS seasonal
    FROM (SELECT series_id, season, avg(value - trend) AS effect FROM trends GROUP BY ALL)
    WINDOW series AS (PARTITION BY series_id)
)
SELECT series_id, obs_date, value, trend, seasonal, value - seasonal AS adjusted
FROM trends JOIN effects USING (series_id, season)
