-- uses: county_figures
SELECT county_fips_code, release_year, density,
       if(n = 1, 0, 100 * points / (5 * (n - 1))) AS need_score,
       rank() OVER (PARTITION BY release_year ORDER BY points DESC) AS need_rank,
       need_score >= 60 AND density < 10 AS underserved
FROM (
    SELECT *, count(*) OVER peers AS n,
           rank() OVER (peers ORDER BY pct_below_poverty)
           + rank() OVER (peers ORDER BY pct_uninsured_under65)
           + rank() OVER (peers ORDER BY unemployment_rate)
           + rank() OVER (peers ORDER BY population_65plus / population)
           + rank() OVER (peers ORDER BY median_household_income DESC) - 5 AS points
    FROM county_figures
    WHERE population > 0 AND pct_below_poverty + pct_uninsured_under65 + unemployment_rate
        + population_65plus + median_household_income IS NOT NULL
    WINDOW peers AS (PARTITION BY release_year)
)
