-- uses: sound_records
SELECT * EXCLUDE (fetched_at) FROM sound_records
