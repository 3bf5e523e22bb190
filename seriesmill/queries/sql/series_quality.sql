-- uses: current_rows
SELECT series_id, reported_id IS NOT NULL AS in_catalog,
    coalesce(COLUMNS('_count$|^bad_dates$|_values$'), 0), first_date, last_date
FROM (
    SELECT series_id, count(*) AS row_count, count(DISTINCT record_id) AS record_count
    FROM raw_observations
    GROUP BY ALL
)
JOIN (
    SELECT series_id, count(*) AS current_count, count(*) FILTER (obs_date IS NULL) AS bad_dates,
        count(*) FILTER (coalesce(value_raw, '.') = '.') AS missing_values,
        count(*) FILTER (value IS NULL AND value_raw <> '.') AS junk_values,
        min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM current_rows
    GROUP BY ALL
) USING (series_id)
FULL JOIN series_catalog USING (series_id)
