-- uses: county_figures
SELECT county_fips_code, release_year, lag(release_year) OVER series AS previous_release, density,
       density - lag(density) OVER series AS density_change,
       100 * density_change / nullif(lag(density) OVER series, 0) AS density_change_pct,
       providers - lag(providers) OVER series AS providers_change,
       population - lag(population) OVER series AS population_change,
       pct_below_poverty - lag(pct_below_poverty) OVER series AS poverty_change,
       pct_uninsured_under65 - lag(pct_uninsured_under65) OVER series AS uninsured_change
FROM county_figures
WINDOW series AS (PARTITION BY county_fips_code ORDER BY release_year)
