-- uses: posted, judged_calls
SELECT summary_id,
    CASE WHEN bool_or(succeeded) THEN 'reused' WHEN count(c.call_id) > 0 THEN 'retried' ELSE 'new' END AS origin,
    count(c.call_id) AS earlier_calls,
    arg_min(c.call_id, (finished_at, c.call_id)) FILTER (succeeded) AS call_id,
    coalesce(arg_min(reply_text, (finished_at, c.call_id)) FILTER (succeeded), 'fresh summary') AS summary
FROM posted LEFT JOIN judged_calls c USING (summary_id)
WHERE class IN ('generic', 'series')
GROUP BY summary_id
