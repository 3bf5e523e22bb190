-- uses: current_rows
SELECT series_id, date, value, pos AS pos_desc, row_number() OVER (PARTITION BY series_id ORDER BY date)::INT AS pos_asc
FROM current_rows
