-- uses: judged_payloads, sound_metadata
WITH held AS (
    FROM judged_payloads
    WHERE outcome = 'sound'
    QUALIFY row_number() OVER (PARTITION BY series_id, kind ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT series_id, m.payload_id AS metadata_payload_id, o.payload_id AS observations_payload_id, title,
    if(o.payload_id IS NULL, NULL, least(100, json_array_length(o.listed)))::BIGINT AS observation_count,
    m.payload_id IS NOT NULL AND o.payload_id IS NOT NULL AS complete, rejected
FROM (SELECT series_id, count(*) FILTER (outcome <> 'sound') AS rejected FROM judged_payloads GROUP BY ALL)
LEFT JOIN (FROM sound_metadata SEMI JOIN held USING (payload_id)) m USING (series_id)
LEFT JOIN (FROM held WHERE kind = 'observations') o USING (series_id)
