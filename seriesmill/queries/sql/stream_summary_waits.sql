-- uses: judged_calls
SELECT r.summary_id,
    CASE bool_or(succeeded) WHEN true THEN 'answered' WHEN false THEN 'failed' ELSE 'unanswered' END AS status,
    count(c.call_id) AS call_count,
    arg_min(c.call_id, (finished_at, c.call_id)) FILTER (succeeded) AS call_id,
    min(datediff('microsecond', received_at, finished_at)) FILTER (succeeded) AS wait_micros
FROM (SELECT DISTINCT summary_id, received_at FROM summary_requests) r
LEFT JOIN judged_calls c
    ON r.summary_id = c.summary_id AND finished_at BETWEEN received_at AND received_at + INTERVAL 30 SECONDS
GROUP BY r.summary_id
