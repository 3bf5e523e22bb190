-- uses: judged_calls
SELECT unnest(['json', 'parquet']) AS file_format, summary_id,
    CASE succeeded WHEN true THEN 'ok' WHEN false THEN 'failed' ELSE 'unanswered' END AS status,
    if(succeeded, reply_text, NULL) AS summary
FROM (SELECT DISTINCT summary_id FROM summary_requests)
LEFT JOIN (
    FROM judged_calls QUALIFY row_number() OVER (PARTITION BY summary_id ORDER BY finished_at DESC, call_id DESC) = 1
) USING (summary_id)
