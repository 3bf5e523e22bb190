-- uses: document_entries, points
WITH pairs AS (
    SELECT document_id, pos, finite_value AS stated, points.value AS stored
    FROM document_entries
    JOIN series_documents USING (document_id)
    LEFT JOIN points ON points.series_id = series_documents.series_id
        AND points.obs_date::VARCHAR = document_entries.date
    WHERE finite_value IS NOT NULL
), factors AS (
    SELECT document_id, list_sort(list(stored / stated))[(count(*) + 1) // 2] AS median
    FROM pairs
    WHERE stored <> 0 AND stated <> 0
    GROUP BY document_id
), judged AS (
    SELECT document_id, series_id, pos, stored, coalesce(median, 1) AS factor,
        abs(factor * stated - stored) > 0.01::DOUBLE * abs(stored) AS disagrees
    FROM series_documents LEFT JOIN pairs USING (document_id) LEFT JOIN factors USING (document_id)
)
SELECT document_id, series_id,
    CASE WHEN count(stored) = 0 THEN 'unverifiable' WHEN bool_or(disagrees) THEN 'disagrees'
        WHEN factor = 1 THEN 'agrees' ELSE 'rebased' END AS status,
    count(stored)::INT AS paired_count, (count(pos) - count(stored))::INT AS unpaired_count, factor,
    (count(*) FILTER (disagrees))::INT AS disagreeing_count, min(pos) FILTER (disagrees) AS first_disagreeing_pos
FROM judged
GROUP BY document_id, series_id, factor
