-- uses: formatted_entries
SELECT document_id, pos, date, value_text FROM formatted_entries
