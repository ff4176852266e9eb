-- uses: county_panel
SELECT release_year, if(grouping(state_fips_code) = 1, 'nation', 'state') AS area_level,
       state_fips_code, count(*) AS counties, sum(population) AS population,
       sum(providers) AS providers, sum(coalesce(fqhcs, 0)) AS fqhcs,
       10000 * sum(providers) / sum(population) AS providers_per_10k,
       weighted_avg(pct_below_poverty, population) AS pct_below_poverty,
       weighted_avg(pct_uninsured_under65, population) AS pct_uninsured_under65
FROM county_panel
WHERE population > 0
GROUP BY release_year, ROLLUP (state_fips_code)
