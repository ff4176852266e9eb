-- uses: data_lines, measure_cells
WITH last_values AS (
    SELECT county_fips_code, release_year, measure_name, cell_value
    FROM measure_cells
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_id, county_fips_code)
), wide AS (
    FROM last_values PIVOT (max(cell_value) FOR measure_name IN (
        'primary_care_mds', 'primary_care_dos', 'nurse_practitioners', 'physician_assistants',
        'dentists_private_practice', 'psychiatrists', 'fqhcs', 'community_health_centers',
        'short_term_gen_hospitals', 'hospital_beds', 'critical_access_hospitals',
        'rural_health_clinics', 'population', 'population_65plus', 'pct_below_poverty',
        'pct_uninsured_under65', 'median_household_income', 'unemployment_rate'))
)
SELECT county_fips_code, release_year, w.* EXCLUDE (county_fips_code, release_year),
       categories_seen, line_count
FROM (
    SELECT county_fips_code, release_year, count(DISTINCT category)::INT AS categories_seen,
           count(*) AS line_count
    FROM data_lines WHERE county_fips_code IS NOT NULL GROUP BY ALL
)
LEFT JOIN wide AS w USING (county_fips_code, release_year)
