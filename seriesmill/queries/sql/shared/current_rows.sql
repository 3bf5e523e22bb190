-- The row fetched last for each series and date text, numbered from the greatest date.
-- uses: typed_rows
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC)::INT AS pos
FROM (
    FROM typed_rows
    QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, record_id DESC) = 1
)
