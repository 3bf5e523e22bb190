-- uses: document_entries
SELECT document_id, coalesce(pos, 0) AS pos, least(10, coalesce(length, 0))::INT AS shown, date, value
FROM series_documents LEFT JOIN (FROM document_entries WHERE pos <= 10) USING (document_id)
