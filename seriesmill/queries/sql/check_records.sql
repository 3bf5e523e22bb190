-- uses: envelopes, payload_entries
SELECT payload_id, e.series_id, e.kind, count(src_pos)::INT AS checked,
    (count(*) FILTER (NOT passes))::INT AS violations,
    min(src_pos) FILTER (NOT passes) AS first_bad_pos,
    if(violations > 0, 'bad_payload', 'ok') AS status
FROM envelopes e LEFT JOIN payload_entries USING (payload_id)
WHERE reason IS NULL
GROUP BY payload_id, e.series_id, e.kind
