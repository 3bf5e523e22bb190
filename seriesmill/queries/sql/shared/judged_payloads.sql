-- Each payload as failed, empty, sound or malformed.
-- uses: envelopes, payload_entries
SELECT *,
    CASE
        WHEN reason IN ('no_reply', 'http_error') THEN 'failed'
        WHEN reason = 'no_series' THEN 'empty'
        WHEN reason IS NULL AND first_bad IS NULL THEN 'sound'
        ELSE 'malformed'
    END AS outcome,
    row_number() OVER (PARTITION BY series_id, kind ORDER BY fetched_at DESC, payload_id DESC) = 1 AS is_newest
FROM envelopes
LEFT JOIN (
    SELECT payload_id, arg_min(entry, src_pos) AS first_bad FROM payload_entries WHERE NOT passes GROUP BY ALL
) USING (payload_id)
