SELECT document_id,
    coalesce(nullif(series_info.title, ''), series_id) AS heading,
    coalesce(nullif(series_info.id, ''), series_id) AS shown_id,
    nullif(series_info.units, '') AS units,
    nullif(series_info.frequency, '') AS frequency,
    nullif(series_info.seasonal_adjustment, '') AS seasonal_adjustment,
    coalesce(observation_count, 0) AS observation_count
FROM series_documents
WHERE series_info IS NOT NULL
