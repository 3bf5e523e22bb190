-- uses: current_rows, sound_records
SELECT series_id, date,
    if(action = 'kept', stored_value, value) AS value, if(action = 'kept', stored_at, fetched_at) AS fetched_at, action
FROM (
    SELECT series_id, date, s.value AS stored_value, s.fetched_at AS stored_at, u.value, u.fetched_at,
        CASE
            WHEN s.fetched_at IS NULL THEN 'inserted'
            WHEN u.fetched_at IS NULL OR u.fetched_at <= s.fetched_at THEN 'kept'
            WHEN u.value IS NOT DISTINCT FROM s.value THEN 'confirmed'
            ELSE 'updated'
        END AS action
    FROM current_rows s
    FULL JOIN (
        FROM sound_records
        QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY (fetched_at, payload_id, src_pos) DESC) = 1
    ) u USING (series_id, date)
)
