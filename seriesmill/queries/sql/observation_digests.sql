-- uses: document_entries
SELECT document_id, count(pos)::INT AS shown, coalesce(string_agg(line, chr(10) ORDER BY pos), '') AS digest
FROM series_documents
LEFT JOIN (
    SELECT *, '- ' || coalesce(date, 'N/A') || ': ' || coalesce(finite_value::VARCHAR, 'No data available') AS line
    FROM document_entries
    WHERE pos <= 10
) USING (document_id)
GROUP BY document_id
