-- Each entry of each document's list with its position.
SELECT document_id, pos::INT AS pos, length, entry.date, entry.value,
    CASE WHEN isfinite(entry.value) THEN entry.value END AS finite_value
FROM (
    SELECT document_id, len(observations) AS length,
        unnest(observations) AS entry, generate_subscripts(observations, 1) AS pos
    FROM series_documents
)
