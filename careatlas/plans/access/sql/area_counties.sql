-- The inhabited counties, once in their state and once in the nation.
-- uses: county_panel
SELECT 'state' AS area_level, * FROM county_panel WHERE population > 0
UNION ALL
SELECT 'nation', * REPLACE (NULL AS state_fips_code) FROM county_panel WHERE population > 0
