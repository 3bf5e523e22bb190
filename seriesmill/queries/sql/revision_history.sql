-- uses: revisions
FROM revisions
