-- uses: facts_by_origin
SELECT * EXCLUDE (origin) FROM facts_by_origin WHERE origin = 'files'
