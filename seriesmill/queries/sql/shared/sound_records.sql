-- The records of each sound observations payload.
-- uses: payload_entries
SELECT payload_id, src_pos, series_id, fetched_at,
    coalesce(entry ->> '$.date', '') AS date,
    CASE WHEN json_type(entry, '$.value') = 'VARCHAR' THEN sent END AS value_raw,
    CASE WHEN regexp_full_match(sent, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
        AND isfinite(try_cast(sent AS DOUBLE)) THEN try_cast(sent AS DOUBLE) END AS value
FROM (SELECT *, entry ->> '$.value' AS sent FROM payload_entries WHERE kind = 'observations')
QUALIFY bool_and(passes) OVER (PARTITION BY payload_id)
