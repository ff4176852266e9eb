-- uses: county_figures, neighbor_pairs
WITH inhabited AS (
    FROM county_figures WHERE population > 0
), links AS (
    FROM neighbor_pairs UNION SELECT county_fips_code, county_fips_code FROM inhabited
), catchments AS (
    SELECT a.county_fips_code, a.release_year, a.density, a.providers,
           count(*) AS catchment_counties, sum(b.population) AS catchment_population
    FROM inhabited AS a
    JOIN links ON here = a.county_fips_code
    JOIN inhabited AS b ON there = b.county_fips_code AND a.release_year = b.release_year
    GROUP BY ALL
)
SELECT a.county_fips_code, a.release_year, a.density, a.catchment_counties, a.catchment_population,
       10000 * sum(b.providers / b.catchment_population) AS access_per_10k
FROM catchments AS a
JOIN links ON here = a.county_fips_code
JOIN catchments AS b ON there = b.county_fips_code AND a.release_year = b.release_year
GROUP BY ALL
