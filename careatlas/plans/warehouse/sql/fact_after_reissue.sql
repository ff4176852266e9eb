-- uses: facts_by_origin
SELECT * EXCLUDE (origin)
FROM facts_by_origin
QUALIFY (origin = 'files')
    = (release_year = '2023-2024' AND bool_or(origin = 'files') OVER (PARTITION BY release_year))
