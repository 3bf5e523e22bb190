SELECT account_id, window_start, count(*) AS call_count,
    count(*) FILTER (coalesce(http_status, 0) NOT BETWEEN 200 AND 299) AS failed_count,
    count(*) FILTER (http_status = 429) AS throttled_count, count(*) > 120 AS over_limit
FROM (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, fetched_at) - to_seconds(unnest([0, 30])) AS window_start
    FROM (SELECT DISTINCT payload_id, account_id, fetched_at, http_status FROM source_payloads)
)
GROUP BY ALL
