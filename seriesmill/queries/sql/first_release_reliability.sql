-- uses: typed_rows
WITH readings AS (
    FROM typed_rows
    WHERE obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, obs_date, fetched_at ORDER BY record_id DESC) = 1
), dates AS (
    SELECT series_id, obs_date, min(fetched_at) FILTER (value IS NOT NULL) AS released_at, max(fetched_at) AS final_at,
        arg_min(value, fetched_at) AS released, arg_max_null(value, fetched_at) AS final
    FROM readings
    GROUP BY ALL
), compared AS (
    SELECT d.*, max({'day': r.obs_date, 'at': r.fetched_at, 'value': r.value}) AS before
    FROM dates d
    LEFT JOIN readings r ON r.series_id = d.series_id AND r.obs_date < d.obs_date AND r.fetched_at <= d.released_at
    WHERE d.final IS NOT NULL AND d.final_at > d.released_at
    GROUP BY ALL
)
SELECT c.series_id, count(*) AS compared_count, count(*) FILTER (c.final <> c.released) AS revised_count,
    avg(c.final - c.released) AS mean_revision, avg(abs(c.final - c.released)) AS mean_abs_revision,
    count(*) FILTER (sign(c.released - c.before.value) * sign(c.final - p.final) < 0) AS reversed_count
FROM compared c
LEFT JOIN dates p ON p.series_id = c.series_id AND p.obs_date = c.before.day
GROUP BY ALL
