-- uses: county_panel
SELECT county_fips_code, release_year, state_fips_code, density,
       rank() OVER (PARTITION BY release_year ORDER BY density) AS national_rank,
       rank() OVER (PARTITION BY release_year, state_fips_code ORDER BY density) AS state_rank,
       100 * cume_dist() OVER (PARTITION BY release_year ORDER BY density) AS national_percentile,
       median(density) OVER (PARTITION BY release_year, state_fips_code) AS state_median
FROM county_panel
WHERE density IS NOT NULL
