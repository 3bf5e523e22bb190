-- uses: judged_payloads
SELECT *, call_count / sum(call_count) OVER (PARTITION BY fetch_date, kind) AS share
FROM (
    SELECT fetched_at::DATE AS fetch_date, kind,
        CASE WHEN http_status = 429 THEN 'throttled' WHEN outcome = 'failed' THEN reason ELSE outcome END AS outcome,
        count(*) AS call_count, count(DISTINCT series_id) AS series_count
    FROM judged_payloads
    GROUP BY ALL
)
