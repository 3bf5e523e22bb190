-- uses: current_rows
WITH known AS (
    SELECT series_id, date, value, value - lag(value) OVER (PARTITION BY series_id ORDER BY date) AS step
    FROM current_rows
    WHERE pos <= 10 AND value IS NOT NULL
)
SELECT series_id, 'largest_step' AS reason, date, value, step FROM known WHERE step IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY abs(step) DESC, date DESC) = 1
UNION ALL
SELECT series_id, 'high', date, value, NULL FROM known
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value DESC, date DESC) = 1
UNION ALL
SELECT series_id, 'low', date, value, NULL FROM known
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value, date DESC) = 1
UNION ALL
SELECT series_id, 'missing', date, NULL, NULL FROM current_rows WHERE pos <= 10 AND value IS NULL
