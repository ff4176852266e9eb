-- uses: panel_values
WITH centered AS (
    SELECT county_fips_code, release_year, measure_name AS indicator, state_fips_code,
           figure AS indicator_value,
           median(figure) OVER (PARTITION BY release_year, state_fips_code, measure_name)
               AS state_median
    FROM panel_values
    WHERE figure IS NOT NULL AND state_fips_code IS NOT NULL AND measure_name IN (
        'density', 'pct_below_poverty', 'pct_uninsured_under65', 'unemployment_rate',
        'median_household_income')
)
SELECT *, 0.6745 * (indicator_value - state_median)
    / nullif(median(abs(indicator_value - state_median)) OVER peers, 0) AS robust_score
FROM centered
WINDOW peers AS (PARTITION BY release_year, state_fips_code, indicator)
QUALIFY count(*) OVER peers >= 5 AND abs(robust_score) > 3.5
