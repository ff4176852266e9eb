-- uses: county_panel
SELECT release_year, coalesce(state, 'all') AS state_group, coalesce(size, 'all') AS size_group,
       coalesce(poverty, 'all') AS poverty_group, count(*) AS counties,
       sum(population) AS population, sum(providers) AS providers,
       10000 * sum(providers) / sum(population) AS providers_per_10k,
       median(density) AS median_density,
       sum(if(density < 10, population, 0)) AS shortage_population
FROM (
    SELECT *, coalesce(state_fips_code, 'unknown') AS state,
           CASE WHEN population >= 100000 THEN 'large' WHEN population >= 10000 THEN 'medium'
                ELSE 'small' END AS size,
           CASE WHEN pct_below_poverty >= 20 THEN 'high' WHEN pct_below_poverty < 20 THEN 'lower'
                ELSE 'unknown' END AS poverty
    FROM county_panel WHERE population > 0
)
GROUP BY release_year, CUBE (state, size, poverty)
