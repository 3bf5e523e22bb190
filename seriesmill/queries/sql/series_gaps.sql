-- uses: current_rows
WITH pairs AS (
    SELECT series_id, lag(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) AS gap_after,
        obs_date AS gap_before,
        regexp_extract(lower(frequency), '^(daily|weekly|monthly|quarterly|annual)') AS cadence
    FROM current_rows JOIN series_catalog USING (series_id)
    WHERE obs_date IS NOT NULL
)
SELECT *,
    CASE cadence
        WHEN 'daily' THEN len([n FOR n IN range(1, gap_before - gap_after) IF isodow(gap_after + n::INT) <= 5])
        WHEN 'weekly' THEN datediff('day', date_trunc('week', gap_after), date_trunc('week', gap_before)) // 7 - 1
        WHEN 'monthly' THEN datediff('month', gap_after, gap_before) - 1
        WHEN 'quarterly' THEN datediff('quarter', gap_after, gap_before) - 1
        WHEN 'annual' THEN datediff('year', gap_after, gap_before) - 1
    END::INT AS missing_periods
FROM pairs
WHERE missing_periods > 0
