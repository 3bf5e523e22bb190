-- uses: current_rows
FROM (
    SELECT series_id, 'desc' AS sort_order, pos, date, value FROM current_rows
    UNION ALL
    SELECT series_id, 'asc', row_number() OVER (PARTITION BY series_id ORDER BY date)::INT, date, value
    FROM current_rows
)
WHERE pos <= 100
