-- uses: sound_metadata
SELECT series_id, (row_number() OVER by_time)::INT AS version_no,
    reported_id, title, units, frequency, seasonal_adjustment,
    fetched_at AS valid_from, lead(fetched_at) OVER by_time AS valid_to
FROM (
    FROM (
        SELECT *, [reported_id, title, units, frequency, seasonal_adjustment] AS state
        FROM sound_metadata
        QUALIFY payload_id = max(payload_id) OVER (PARTITION BY series_id, fetched_at)
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY series_id ORDER BY fetched_at)
)
WINDOW by_time AS (PARTITION BY series_id ORDER BY fetched_at)
