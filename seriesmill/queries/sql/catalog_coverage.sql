-- uses: points
SELECT ['both', 'frequency', 'total'][grouping(f) + grouping(u) + 1] AS level,
    coalesce(f, 'ALL') AS frequency, coalesce(u, 'ALL') AS units,
    count(DISTINCT series_id) AS series_count, count(*) FILTER (obs_date IS NULL) AS empty_series,
    count(obs_date) AS point_count, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM (
    SELECT series_id, coalesce(nullif(frequency, ''), 'N/A') AS f, coalesce(nullif(units, ''), 'N/A') AS u
    FROM series_catalog
)
LEFT JOIN points USING (series_id)
GROUP BY ROLLUP (f, u)
