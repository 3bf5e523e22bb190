-- uses: current_rows
SELECT series_id, title, count(pos) AS stored_count, count(*) FILTER (pos <= 100) AS observation_count,
    count(*) FILTER (pos <= 100 AND value IS NULL) AS missing_count
FROM series_catalog LEFT JOIN current_rows USING (series_id)
GROUP BY ALL
