-- uses: points
WITH levels AS (
    SELECT series_id, year(obs_date) * 12 + month(obs_date) AS month_no, arg_max(value, obs_date) AS closing
    FROM points
    GROUP BY ALL
), changes AS (
    SELECT a.series_id, a.month_no, a.closing - b.closing AS change
    FROM levels a JOIN levels b ON a.series_id = b.series_id AND a.month_no = b.month_no + 1
), leads AS (
    SELECT *, unnest([0, 1, 2, 3]) AS lag_months
    FROM changes
    WHERE series_id = (
        SELECT series_id FROM raw_observations GROUP BY series_id
        ORDER BY count(DISTINCT record_id) DESC, series_id LIMIT 1
    )
)
SELECT c.series_id, lag_months, h.series_id AS headline_id, count(*) AS pair_count,
    if(min(c.change) < max(c.change) AND min(h.change) < max(h.change), corr(c.change, h.change), NULL) AS correlation
FROM changes c JOIN leads h ON c.month_no = h.month_no + lag_months AND c.series_id <> h.series_id
GROUP BY ALL
HAVING pair_count >= 24
