-- Each pair of counties adds its term once with either sign, so a county's pairs sum to its
-- providers times the residents served worse, less the residents served better.
-- uses: area_counties
SELECT release_year, area_level, state_fips_code, count(*) AS counties,
       sum(providers * (at_most - at_least)) / nullif(sum(providers) * sum(population), 0) AS gini,
       sum(abs(providers * residents - all_providers * population) / residents) / 2
           AS providers_to_move
FROM (
    SELECT *, sum(population) OVER area AS residents, sum(providers) OVER area AS all_providers,
           sum(population) OVER (area ORDER BY providers / population) AS at_most,
           sum(population) OVER (area ORDER BY providers / population DESC) AS at_least
    FROM area_counties
    WINDOW area AS (PARTITION BY release_year, area_level, state_fips_code)
)
GROUP BY ALL
