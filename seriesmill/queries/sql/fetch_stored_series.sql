-- uses: requested_ids, stored_documents
FROM stored_documents SEMI JOIN requested_ids USING (series_id)
