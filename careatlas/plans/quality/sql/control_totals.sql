-- uses: stage_releases, fact_primary_care, county_panel, measure_names
WITH stages AS (
    SELECT 'raw' AS stage, * EXCLUDE (fips_st_cnty) FROM stage_releases
    UNION ALL BY NAME
    SELECT 'fact' AS stage, * EXCLUDE (fips_st_cnty, county_name, state_fips_code)
    FROM fact_primary_care
    UNION ALL BY NAME
    SELECT 'panel' AS stage, * EXCLUDE (county_fips_code, county_name, state_fips_code)
    FROM county_panel
), figures AS (
    FROM stages UNPIVOT INCLUDE NULLS (
        figure FOR measure_name IN (COLUMNS(* EXCLUDE (stage, release_year))))
)
SELECT release_year, measure_name,
       sum(figure) FILTER (stage = 'raw') AS raw_total,
       sum(figure) FILTER (stage = 'fact') AS fact_total,
       sum(figure) FILTER (stage = 'panel') AS panel_total,
       100 * (fact_total - panel_total) / nullif(panel_total, 0) AS excess_pct
FROM figures JOIN measure_names USING (measure_name)
WHERE NOT regexp_matches(measure_name, '^pct_|_rate$|_income$')
GROUP BY release_year, measure_name
