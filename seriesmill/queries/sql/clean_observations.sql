-- uses: typed_rows
SELECT record_id, series_id, date, obs_date, value,
    CASE
        WHEN value IS NOT NULL THEN 'number'
        WHEN coalesce(value_raw, '.') = '.' THEN 'missing'
        ELSE 'junk'
    END AS value_state
FROM typed_rows
