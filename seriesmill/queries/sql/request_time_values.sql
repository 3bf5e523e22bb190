-- uses: valid_requests, typed_rows
WITH holdings AS (
    SELECT DISTINCT series_id, fetched_at AS since,
        max(struct_pack(obs_date, fetched_at, record_id, value))
            OVER (PARTITION BY series_id ORDER BY fetched_at) AS held
    FROM typed_rows
    WHERE obs_date IS NOT NULL
)
SELECT request_id, r.series_id, held.record_id, held.obs_date, held.fetched_at, held.value
FROM valid_requests r ASOF LEFT JOIN holdings h ON r.series_id = h.series_id AND requested_at >= since
