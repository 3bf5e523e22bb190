-- The list entries that count in each good envelope, and whether each passes.
-- uses: envelopes
SELECT *,
    json_type(entry) = 'OBJECT' AND CASE kind
        WHEN 'metadata' THEN coalesce(json_type(entry, '$.id'), 'VARCHAR') = 'VARCHAR'
            AND coalesce(json_type(entry, '$.title'), 'VARCHAR') = 'VARCHAR'
            AND coalesce(json_type(entry, '$.units'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(entry, '$.frequency'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(entry, '$.seasonal_adjustment'), 'NULL') IN ('NULL', 'VARCHAR')
        ELSE json_exists(entry, '$.value') AND coalesce(json_type(entry, '$.date'), 'VARCHAR') = 'VARCHAR'
    END AS passes
FROM (
    SELECT payload_id, series_id, kind, fetched_at,
        unnest(json_extract(listed, '$[*]')) AS entry,
        unnest(range(1, json_array_length(listed)::INT + 1))::INT AS src_pos
    FROM envelopes
    WHERE reason IS NULL
)
WHERE kind = 'observations' OR src_pos = 1
