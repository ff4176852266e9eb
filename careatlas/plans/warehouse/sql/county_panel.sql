-- uses: county_figures, county_dimension
SELECT county_fips_code, release_year, county_name, state_fips_code,
       f.* EXCLUDE (county_fips_code, release_year)
FROM county_figures AS f LEFT JOIN county_dimension USING (county_fips_code)
