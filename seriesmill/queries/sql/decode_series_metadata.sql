-- uses: sound_metadata
FROM sound_metadata
