-- uses: panel_values
SELECT county_fips_code, release_year, measure_name,
       coalesce(earlier, later, state_median) AS filled_value,
       CASE WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later'
            WHEN state_median IS NOT NULL THEN 'state_median' ELSE 'none' END AS fill_source
FROM (
    SELECT *,
           last_value(figure IGNORE NULLS) OVER (series ORDER BY release_year) AS earlier,
           last_value(figure IGNORE NULLS) OVER (series ORDER BY release_year DESC) AS later,
           median(figure) FILTER (state_fips_code IS NOT NULL)
               OVER (PARTITION BY release_year, state_fips_code, measure_name) AS state_median
    FROM panel_values
    WHERE measure_name NOT IN ('providers', 'density')
    WINDOW series AS (PARTITION BY county_fips_code, measure_name)
)
WHERE figure IS NULL
