-- uses: valid_requests
SELECT request_id, account_id, series_id, queue_pos,
    max(requested_at - to_seconds(queue_pos)) OVER (PARTITION BY account_id ORDER BY queue_pos) + to_seconds(queue_pos)
        AS start_at,
    datediff('microsecond', requested_at, start_at) AS wait_micros
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY requested_at, request_id) AS queue_pos
    FROM valid_requests
)
