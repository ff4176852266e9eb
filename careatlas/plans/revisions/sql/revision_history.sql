-- uses: valid_revisions
SELECT revision_id, county_fips_code, release_year, measure_name,
       row_number() OVER series AS version_number, new_value, revised_at AS valid_from,
       lead(revised_at) OVER series AS valid_to, valid_to IS NULL AS is_current
FROM (
    FROM valid_revisions
    WINDOW series AS (PARTITION BY county_fips_code, release_year, measure_name
                      ORDER BY revised_at, revision_id)
    QUALIFY row_number() OVER series = 1 OR new_value IS DISTINCT FROM lag(new_value) OVER series
)
WINDOW series AS (PARTITION BY county_fips_code, release_year, measure_name
                  ORDER BY revised_at, revision_id)
