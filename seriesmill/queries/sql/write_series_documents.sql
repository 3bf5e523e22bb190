-- uses: document_entries
SELECT unnest(['json', 'parquet']) AS file_format, document_id, coalesce(pos, 0) AS pos, series_id,
    series_info IS NOT NULL AS has_info, series_info.id AS reported_id, series_info.title, series_info.units,
    series_info.frequency, series_info.seasonal_adjustment,
    observations IS NOT NULL AS has_list, observation_count, date, finite_value AS value
FROM series_documents LEFT JOIN document_entries USING (document_id)
