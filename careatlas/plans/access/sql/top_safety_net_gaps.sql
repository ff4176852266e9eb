-- uses: county_panel
SELECT release_year, state_fips_code,
       row_number() OVER (PARTITION BY release_year, state_fips_code
                          ORDER BY uninsured_residents DESC, county_fips_code)::INT AS priority,
       county_fips_code, county_name, uninsured_residents, density
FROM (
    SELECT *, (population - population_65plus) * pct_uninsured_under65 / 100 AS uninsured_residents
    FROM county_panel
)
WHERE state_fips_code IS NOT NULL AND uninsured_residents > 0
  AND fqhcs + community_health_centers + rural_health_clinics + critical_access_hospitals = 0
QUALIFY priority <= 5
