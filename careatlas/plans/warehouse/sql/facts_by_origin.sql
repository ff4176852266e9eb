-- The fact rows of the raw tables and of the delivered files, told apart by origin.
-- DuckDB divides decimals as doubles, so the ratio is worked out in whole billionths.
-- uses: raw_rows, landed_rows
WITH landed AS (
    SELECT * EXCLUDE (st_name, st_name_abbrev, cnty_name, fips_st, fips_cnty)
    FROM (SELECT 'tables' AS origin, * FROM raw_rows
          UNION ALL BY NAME SELECT 'files' AS origin, * FROM landed_rows)
), exact AS (
    SELECT origin, fips_st_cnty, release_year,
           try_cast(COLUMNS(* EXCLUDE (origin, fips_st_cnty, release_year))::VARCHAR AS DECIMAL(26, 9))
    FROM landed
), derived AS (
    SELECT *,
           list_sum([0, primary_care_mds, primary_care_dos, nurse_practitioners, physician_assistants])
               AS total_primary_care_providers,
           (total_primary_care_providers * 1000000000)::HUGEINT AS t,
           (population * 1000000000)::HUGEINT AS p,
           CASE WHEN p > 0
                THEN sign(t) * (((abs(t) * 2000000000 + p) // (2 * p) + 500) // 1000) / 100
           END AS primary_care_providers_per_10k
    FROM exact
), doubles AS (
    SELECT origin, fips_st_cnty, release_year,
           COLUMNS(* EXCLUDE (origin, fips_st_cnty, release_year))::DOUBLE
    FROM derived
)
SELECT origin, fips_st_cnty, area_name AS county_name, state_fips_code, release_year,
       primary_care_mds, primary_care_dos, nurse_practitioners, physician_assistants,
       total_primary_care_providers, fqhcs, community_health_centers, rural_health_clinics,
       critical_access_hospitals, population, population_65plus, pct_below_poverty,
       pct_uninsured_under65, unemployment_rate, median_household_income,
       primary_care_providers_per_10k, dentists_private_practice, psychiatrists, hospital_beds,
       short_term_gen_hospitals
FROM doubles
LEFT JOIN fips_codes_all ON summary_level = '050' AND county_fips_code = lpad(fips_st_cnty, 5, '0')
