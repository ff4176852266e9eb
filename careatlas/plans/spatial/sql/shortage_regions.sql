-- uses: county_figures, neighbor_pairs
WITH RECURSIVE short AS (
    FROM county_figures WHERE density < 10
), reached (county_fips_code, release_year, origin) AS (
    SELECT county_fips_code, release_year, county_fips_code FROM short
    UNION
    SELECT there, r.release_year, origin
    FROM reached AS r
    JOIN neighbor_pairs ON here = r.county_fips_code AND origin < there
    JOIN short AS s ON there = s.county_fips_code AND r.release_year = s.release_year
)
SELECT county_fips_code, release_year, region_code, count(*) OVER region AS region_counties,
       sum(population) OVER region AS region_population,
       sum(providers) OVER region AS region_providers
FROM short
JOIN (SELECT county_fips_code, release_year, min(origin) AS region_code FROM reached GROUP BY ALL)
    USING (county_fips_code, release_year)
WINDOW region AS (PARTITION BY release_year, region_code)
