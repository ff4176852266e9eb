-- uses: valid_revisions
SELECT county_fips_code, release_year, measure_name, revision_id, new_value, revised_at
FROM valid_revisions
QUALIFY row_number() OVER (PARTITION BY county_fips_code, release_year, measure_name
                           ORDER BY revised_at DESC, revision_id DESC) = 1
