-- uses: formatted_entries
SELECT document_id, pos, date, value_text, if(length > 20, 'Showing 20 of ' || length || ' observations', NULL) AS note
FROM formatted_entries
WHERE pos <= 20
