-- The panel as one row per county, release and measure, providers and density included.
-- uses: county_panel
FROM county_panel UNPIVOT INCLUDE NULLS (figure FOR measure_name IN (
    COLUMNS(* EXCLUDE (county_fips_code, release_year, county_name, state_fips_code))))
