-- uses: judged_calls, document_entries
WITH figures AS (
    SELECT call_id, NOT EXISTS (
        FROM document_entries e
        WHERE e.document_id = f.document_id AND pos <= 10
            AND abs(replace(figure, ',', '')::DOUBLE - finite_value)
                <= 0.50001 * pow(10, -len(split_part(figure, '.', 2)))
    ) AS is_unsupported
    FROM (SELECT *, unnest(regexp_extract_all(reply_text, '-?\d[\d,]*\.\d+')) AS figure FROM judged_calls) f
)
SELECT call_id, document_id, length(reply_text) > 50 AS long_enough,
    contains(lower(reply_text), lower(series_id)) OR regexp_matches(lower(reply_text), 'economic|data') AS on_topic,
    count(is_unsupported)::INT AS figures, (count(*) FILTER (is_unsupported))::INT AS unsupported,
    long_enough AND on_topic AND unsupported = 0 AS passed
FROM judged_calls JOIN series_documents USING (document_id) LEFT JOIN figures USING (call_id)
WHERE succeeded
GROUP BY call_id, document_id, reply_text, series_id
