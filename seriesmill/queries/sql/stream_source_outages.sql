WITH failed AS (
    SELECT *,
        fetched_at > lag(fetched_at) OVER (PARTITION BY account_id ORDER BY fetched_at) + INTERVAL 5 MINUTES AS opens
    FROM (SELECT DISTINCT * FROM source_payloads WHERE coalesce(http_status, 0) NOT BETWEEN 200 AND 299)
)
SELECT account_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS call_count,
    count(*) FILTER (http_status IS NULL) AS no_reply_count, count(DISTINCT series_id) AS series_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY fetched_at) AS incident FROM failed)
GROUP BY account_id, incident
