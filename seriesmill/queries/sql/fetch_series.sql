-- uses: replies, sound_metadata, sound_records
SELECT series_id, coalesce(pos, 0)::INT AS pos, reported_id, title, units, frequency, seasonal_adjustment,
    count(date) OVER (PARTITION BY series_id) AS observation_count, date, value
FROM sound_metadata
SEMI JOIN (SELECT payload_id FROM replies) USING (payload_id)
SEMI JOIN (FROM replies WHERE kind = 'observations' AND outcome = 'sound') USING (series_id)
LEFT JOIN (
    SELECT series_id, date, value, row_number() OVER (PARTITION BY series_id ORDER BY date DESC, src_pos) AS pos
    FROM sound_records SEMI JOIN replies USING (payload_id)
    QUALIFY pos <= 100
) USING (series_id)
