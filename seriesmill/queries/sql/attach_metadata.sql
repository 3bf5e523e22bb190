-- uses: stored_documents
FROM stored_documents
