-- Each published value of each dated observation.
-- uses: typed_rows
SELECT series_id, obs_date, (row_number() OVER by_time)::INT AS version_no, value,
    value - lag(value) OVER by_time AS revision,
    fetched_at AS valid_from, lead(fetched_at) OVER by_time AS valid_to
FROM (
    FROM (
        FROM typed_rows
        WHERE obs_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series_id, obs_date, fetched_at ORDER BY record_id DESC) = 1
    )
    WINDOW fetches AS (PARTITION BY series_id, obs_date ORDER BY fetched_at)
    QUALIFY row_number() OVER fetches = 1 OR value IS DISTINCT FROM lag(value) OVER fetches
)
WINDOW by_time AS (PARTITION BY series_id, obs_date ORDER BY fetched_at)
