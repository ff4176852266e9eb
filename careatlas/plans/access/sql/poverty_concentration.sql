-- uses: county_panel
SELECT release_year, state_fips_code, count(*) AS counties, sum(poor) AS poor_residents,
       sum(if(pct_below_poverty >= 20, poor, 0)) / nullif(sum(poor), 0) AS high_poverty_share,
       sum(abs(poor_share - other_share)) / 2 AS dissimilarity
FROM (
    SELECT *, population * pct_below_poverty / 100 AS poor,
           poor / nullif(sum(poor) OVER state, 0) AS poor_share,
           (population - poor) / nullif(sum(population - poor) OVER state, 0) AS other_share
    FROM county_panel
    WHERE population > 0 AND pct_below_poverty <= 100
    WINDOW state AS (PARTITION BY release_year, state_fips_code)
)
GROUP BY ALL
