-- uses: current_rows
SELECT series_id, pos, date, value, record_id, fetched_at FROM current_rows WHERE pos <= 100
