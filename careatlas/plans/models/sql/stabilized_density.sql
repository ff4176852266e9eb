-- uses: county_panel
WITH rates AS (
    SELECT *, providers / population AS r, sum(providers) OVER state / sum(population) OVER state AS m
    FROM county_panel WHERE population > 0
    WINDOW state AS (PARTITION BY release_year, state_fips_code)
), spreads AS (
    SELECT *, greatest(sum(population * (r - m) * (r - m)) OVER state / sum(population) OVER state
                       - m / avg(population) OVER state, 0) AS v
    FROM rates
    WINDOW state AS (PARTITION BY release_year, state_fips_code)
)
SELECT county_fips_code, release_year, density,
       if(v = 0, 0, v / (v + m / population)) AS own_weight,
       10000 * (m + own_weight * (r - m)) AS stabilized_per_10k
FROM spreads
