-- uses: area_counties
SELECT release_year, area_level, state_fips_code, sum(population) AS population,
       min(density) FILTER (10 * reached >= residents) AS density_p10,
       min(density) FILTER (10 * reached >= 5 * residents) AS density_p50,
       min(density) FILTER (10 * reached >= 9 * residents) AS density_p90
FROM (
    SELECT *, sum(population) OVER area AS residents,
           sum(population) OVER (area ORDER BY density) AS reached
    FROM area_counties
    WINDOW area AS (PARTITION BY release_year, area_level, state_fips_code)
)
GROUP BY release_year, area_level, state_fips_code
