-- uses: fact_primary_care
SELECT fips_st_cnty, county_name, state_fips_code, release_year, population,
       primary_care_providers_per_10k, pct_uninsured_under65, pct_below_poverty, fqhcs
FROM fact_primary_care
WHERE release_year = '2024-2025'
