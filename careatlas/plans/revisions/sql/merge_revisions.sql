-- uses: panel_values, valid_revisions, county_dimension
WITH newest AS (
    SELECT county_fips_code, release_year, measure_name, new_value, revision_id
    FROM valid_revisions
    QUALIFY row_number() OVER (PARTITION BY county_fips_code, release_year, measure_name
                               ORDER BY revised_at DESC, revision_id DESC) = 1
), merged AS (
    SELECT county_fips_code, release_year, measure_name,
           if(revision_id IS NULL, figure, new_value) AS figure,
           CASE WHEN count(p.measure_name) OVER panel_row = 0 THEN 'inserted'
                WHEN count(revision_id) OVER panel_row > 0 THEN 'revised'
                ELSE 'untouched' END AS row_status
    FROM panel_values AS p FULL JOIN newest USING (county_fips_code, release_year, measure_name)
    WINDOW panel_row AS (PARTITION BY county_fips_code, release_year)
), wide AS (
    SELECT *,
           list_sum([0, primary_care_mds, primary_care_dos, nurse_practitioners, physician_assistants])
               AS providers,
           (providers::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS t,
           (population::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS p
    FROM merged PIVOT (max(figure) FOR measure_name IN (
        'primary_care_mds', 'primary_care_dos', 'nurse_practitioners', 'physician_assistants',
        'dentists_private_practice', 'psychiatrists', 'fqhcs', 'community_health_centers',
        'short_term_gen_hospitals', 'hospital_beds', 'critical_access_hospitals',
        'rural_health_clinics', 'population', 'population_65plus', 'pct_below_poverty',
        'pct_uninsured_under65', 'median_household_income', 'unemployment_rate'))
)
SELECT county_fips_code, release_year, county_name, state_fips_code,
       w.* EXCLUDE (county_fips_code, release_year, row_status, t, p),
       CASE WHEN p > 0 THEN (((t * 2000000000 + p) // (2 * p) + 500) // 1000) / 100 END AS density,
       row_status
FROM wide AS w LEFT JOIN county_dimension USING (county_fips_code)
