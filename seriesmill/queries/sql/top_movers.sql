-- uses: points
SELECT frequency, direction,
    row_number() OVER (PARTITION BY frequency, direction ORDER BY abs(relative_change) DESC, series_id)::INT AS place,
    series_id, obs_date, value, previous_value, relative_change
FROM (
    SELECT *, lag(value) OVER (PARTITION BY series_id ORDER BY obs_date) AS previous_value,
        (value - previous_value) / nullif(abs(previous_value), 0) AS relative_change,
        if(relative_change > 0, 'up', 'down') AS direction
    FROM points
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY series_id)
)
JOIN (SELECT series_id, coalesce(frequency, '') AS frequency FROM series_catalog) USING (series_id)
WHERE relative_change <> 0
QUALIFY place <= 20
