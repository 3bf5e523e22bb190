-- uses: judged_calls
WITH placed AS (
    SELECT c.*, coalesce(received_at, saved_at) AS asked_at,
        if(received_at IS NULL, 'document ' || d.document_id, 'request ' || r.summary_id) AS subject
    FROM judged_calls c
    LEFT JOIN (SELECT DISTINCT summary_id, received_at FROM summary_requests) r ON r.summary_id = c.summary_id
    LEFT JOIN series_documents d ON d.document_id = c.document_id
), ordered AS (
    SELECT *, count(*) OVER earlier AS calls_before, epoch_us(finished_at) - epoch_us(asked_at) AS wait,
        if(subject IS NULL, NULL, count(*) FILTER (succeeded) OVER earlier > 0) AS was_answered
    FROM placed
    WINDOW earlier AS (
        PARTITION BY subject ORDER BY finished_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (waits),
    waits[(50 * answer_count + 99) // 100] AS median_wait_micros,
    waits[(95 * answer_count + 99) // 100] AS p95_wait_micros
FROM (
    SELECT finished_at::DATE AS call_date, model_name, count(*) AS call_count,
        count(*) FILTER (NOT succeeded) AS failed_count, count(*) FILTER (subject IS NULL) AS orphan_count,
        count(*) FILTER (succeeded AND NOT was_answered) AS answer_count,
        count(*) FILTER (calls_before > 0 AND NOT was_answered) AS retry_count,
        count(*) FILTER (was_answered) AS wasted_count,
        list(wait ORDER BY wait) FILTER (succeeded AND NOT was_answered) AS waits
    FROM ordered
    GROUP BY ALL
)
