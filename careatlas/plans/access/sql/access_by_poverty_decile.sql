-- uses: county_figures
SELECT release_year, (1 + floor(10 * residents_before / residents))::INT AS decile,
       count(*) AS counties, sum(population) AS population,
       min(pct_below_poverty) AS min_poverty, max(pct_below_poverty) AS max_poverty,
       10000 * sum(providers) / sum(population) AS providers_per_10k,
       10000 * sum(coalesce(fqhcs, 0)) / sum(population) AS fqhcs_per_10k,
       weighted_avg(pct_uninsured_under65, population) AS pct_uninsured_under65
FROM (
    SELECT *, sum(population) OVER (PARTITION BY release_year) AS residents,
           sum(population) OVER (PARTITION BY release_year ORDER BY pct_below_poverty, county_fips_code)
               - population AS residents_before
    FROM county_figures
    WHERE population > 0 AND pct_below_poverty IS NOT NULL
)
GROUP BY 1, 2
