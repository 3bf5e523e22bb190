-- uses: document_entries
WITH chained AS (
    SELECT document_id, series_id, lag(document_id) OVER saved AS previous_id,
        info IS DISTINCT FROM lag(info) OVER saved AS info_differs,
        head IS DISTINCT FROM lag(head) OVER saved AS head_differs
    FROM (
        SELECT *,
            [series_info.id, series_info.title, series_info.units, series_info.frequency,
                series_info.seasonal_adjustment] AS info,
            coalesce([(o.date, if(isfinite(o.value), o.value, NULL)) FOR o IN observations[:10]], []) AS head
        FROM series_documents
    )
    WINDOW saved AS (PARTITION BY series_id ORDER BY saved_at, document_id)
), firsts AS (
    FROM document_entries WHERE date IS NOT NULL QUALIFY pos = min(pos) OVER (PARTITION BY document_id, date)
), counts AS (
    SELECT c.document_id, count(*) FILTER (o.date IS NULL) AS added,
        count(*) FILTER (o.date IS NOT NULL AND o.finite_value IS DISTINCT FROM n.finite_value) AS revised
    FROM chained c
    JOIN firsts n ON n.document_id = c.document_id
    LEFT JOIN firsts o ON o.document_id = c.previous_id AND o.date = n.date
    GROUP BY ALL
)
SELECT document_id, series_id, previous_id,
    if(previous_id IS NULL, NULL, info_differs) AS info_changed,
    if(previous_id IS NULL, NULL, head_differs) AS window_changed,
    if(previous_id IS NULL, NULL, coalesce(added, 0))::INT AS added,
    if(previous_id IS NULL, NULL, coalesce(revised, 0))::INT AS revised,
    previous_id IS NULL OR info_differs OR head_differs AS needs_summary
FROM chained LEFT JOIN counts USING (document_id)
