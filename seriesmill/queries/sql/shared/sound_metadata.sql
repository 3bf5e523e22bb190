-- The catalog fields of each sound metadata payload.
-- uses: payload_entries
SELECT payload_id, series_id, fetched_at,
    coalesce(entry ->> '$.id', series_id) AS reported_id,
    coalesce(entry ->> '$.title', '') AS title,
    entry ->> '$.units' AS units,
    entry ->> '$.frequency' AS frequency,
    entry ->> '$.seasonal_adjustment' AS seasonal_adjustment
FROM payload_entries
WHERE kind = 'metadata' AND passes
