-- uses: sound_metadata
WITH updates AS (
    SELECT * EXCLUDE (payload_id, fetched_at), fetched_at AS updated_at
    FROM sound_metadata
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, payload_id DESC) = 1
), changes AS (
    SELECT u.*,
        CASE
            WHEN c.series_id IS NULL THEN 'inserted'
            WHEN [u.reported_id, u.title, u.units, u.frequency, u.seasonal_adjustment] IS NOT DISTINCT FROM
                [c.reported_id, c.title, c.units, c.frequency, c.seasonal_adjustment] THEN 'confirmed'
            ELSE 'updated'
        END AS action
    FROM updates u LEFT JOIN series_catalog c ON u.series_id = c.series_id
    WHERE c.series_id IS NULL OR u.updated_at > c.updated_at
)
FROM changes
UNION ALL
SELECT *, 'kept' FROM series_catalog ANTI JOIN changes USING (series_id)
