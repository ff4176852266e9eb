-- uses: panel_values
WITH indicators AS (
    FROM panel_values WHERE measure_name IN (
        'density', 'median_household_income', 'pct_below_poverty', 'pct_uninsured_under65',
        'population', 'unemployment_rate')
), paired AS (
    SELECT release_year, a.measure_name AS indicator_a, b.measure_name AS indicator_b,
           a.figure + 0 * b.figure AS x, b.figure + 0 * a.figure AS y
    FROM indicators AS a JOIN indicators AS b USING (county_fips_code, release_year)
    WHERE a.measure_name < b.measure_name
), ranked AS (
    SELECT *,
           (rank() OVER (pair ORDER BY x) + count(x) OVER (pair ORDER BY x)) / 2 + 0 * x AS rank_x,
           (rank() OVER (pair ORDER BY y) + count(y) OVER (pair ORDER BY y)) / 2 + 0 * y AS rank_y
    FROM paired
    WINDOW pair AS (PARTITION BY release_year, indicator_a, indicator_b)
)
SELECT release_year, indicator_a, indicator_b, count(x) AS counties,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM ranked
GROUP BY ALL
