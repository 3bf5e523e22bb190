-- uses: requested_ids, judged_payloads
WITH offers AS (
    SELECT series_id, kind,
        arg_max(payload_id, (fetched_at, payload_id)) FILTER (fetched_at < '2025-06-08') AS landed,
        max(payload_id) FILTER (is_newest AND fetched_at >= '2025-06-08') AS answer
    FROM judged_payloads
    WHERE outcome = 'sound'
    GROUP BY ALL
), held AS (
    SELECT series_id, m.landed AS had_metadata, o.landed AS had_observations,
        coalesce(m.landed, m.answer) AS metadata_payload_id,
        coalesce(o.landed, if(metadata_payload_id IS NULL, NULL, o.answer)) AS observations_payload_id
    FROM requested_ids
    LEFT JOIN (FROM offers WHERE kind = 'metadata') m USING (series_id)
    LEFT JOIN (FROM offers WHERE kind = 'observations') o USING (series_id)
)
SELECT series_id,
    (had_metadata IS NULL)::INT + (had_observations IS NULL AND metadata_payload_id IS NOT NULL)::INT AS calls,
    metadata_payload_id, observations_payload_id,
    metadata_payload_id IS NOT NULL AND observations_payload_id IS NOT NULL AS complete
FROM held
