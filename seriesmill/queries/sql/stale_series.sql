-- uses: points
SELECT series_id, usual_gap_days, last_date, age_days,
    age_days > 30 AND age_days > 3 * usual_gap_days AS is_stale, last_fetched_at
FROM (
    SELECT series_id, median(gap)::DOUBLE AS usual_gap_days, max(obs_date) AS last_date,
        ((SELECT max(fetched_at)::DATE FROM raw_observations) - max(obs_date))::INT AS age_days
    FROM (SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) AS gap FROM points)
    GROUP BY series_id
    HAVING count(*) > 1
)
JOIN (SELECT series_id, max(fetched_at) AS last_fetched_at FROM raw_observations GROUP BY ALL) USING (series_id)
