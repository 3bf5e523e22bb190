-- Every stored row with its date and value typed.
SELECT *,
    coalesce(date_raw, '') AS date,
    CASE WHEN regexp_full_match(date_raw, '\d{4}-\d\d-\d\d') AND date_raw >= '0001'
        THEN try_cast(date_raw AS DATE) END AS obs_date,
    CASE WHEN regexp_full_match(value_raw, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
        AND isfinite(try_cast(value_raw AS DOUBLE)) THEN try_cast(value_raw AS DOUBLE) END AS value
FROM raw_observations
