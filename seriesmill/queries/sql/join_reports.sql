-- uses: judged_calls
SELECT document_id, keep_partial, series_id,
    CASE succeeded WHEN true THEN 'ok' WHEN false THEN 'failed' ELSE 'unanswered' END AS status,
    if(succeeded, reply_text, NULL) AS summary,
    if(succeeded OR keep_partial, series_info.title, NULL) AS title,
    if(succeeded OR keep_partial, observation_count, NULL) AS observation_count,
    if(succeeded OR keep_partial, observations[1].date, NULL) AS first_date,
    if(succeeded OR keep_partial, observations[1].value, NULL) AS first_value
FROM (SELECT *, unnest([false, true]) AS keep_partial FROM series_documents)
LEFT JOIN (
    FROM judged_calls QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY finished_at DESC, call_id DESC) = 1
) USING (document_id)
