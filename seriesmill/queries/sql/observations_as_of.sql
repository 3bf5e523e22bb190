-- uses: typed_rows
WITH readings AS (
    FROM typed_rows
    QUALIFY row_number() OVER (PARTITION BY series_id, date, fetched_at ORDER BY record_id DESC) = 1
)
SELECT series_id, date, value, record_id, fetched_at,
    (
        SELECT min(later.fetched_at) FROM readings later
        WHERE (later.series_id, later.date) = (held.series_id, held.date)
            AND later.fetched_at > held.fetched_at AND later.value IS DISTINCT FROM held.value
    ) AS revised_at
FROM readings held
WHERE fetched_at <= '2025-01-01'
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY series_id, date)
