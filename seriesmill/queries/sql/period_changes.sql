-- uses: points
WITH placed AS (
    SELECT *, lag(value) OVER (PARTITION BY series_id ORDER BY obs_date) AS previous_value,
        (obs_date - INTERVAL 1 YEAR)::DATE AS target
    FROM points
)
SELECT p.series_id, p.obs_date, p.value, p.value - previous_value AS change,
    change / nullif(abs(previous_value), 0) AS relative_change,
    if(target - y.obs_date <= 6, y.obs_date, NULL) AS year_ago_date,
    if(target - y.obs_date <= 6, (p.value - y.value) / nullif(abs(y.value), 0), NULL) AS yearly_change
FROM placed p ASOF LEFT JOIN points y ON p.series_id = y.series_id AND target >= y.obs_date
