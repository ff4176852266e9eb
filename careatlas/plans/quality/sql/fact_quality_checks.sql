-- uses: fact_primary_care
SELECT release_year, check_name, count(*) FILTER (fails) AS failing_rows, count(*) AS total_rows
FROM (
    SELECT release_year,
           fips_st_cnty IS NULL AS null_key,
           count(fips_st_cnty) OVER (PARTITION BY release_year, fips_st_cnty) > 1 AS repeated_key,
           county_name IS NULL AS no_name,
           coalesce(population, 0) <= 0 AS no_population,
           primary_care_mds IS NULL AND primary_care_dos IS NULL
               AND nurse_practitioners IS NULL AND physician_assistants IS NULL AS no_supply_reported,
           least(*COLUMNS(* EXCLUDE (fips_st_cnty, county_name, state_fips_code, release_year,
               total_primary_care_providers, primary_care_providers_per_10k))) < 0 AS negative_measure,
           pct_below_poverty > 100 OR pct_uninsured_under65 > 100 OR unemployment_rate > 100
               AS percent_over_100,
           population_65plus > population AS seniors_exceed_population,
           hospital_beds > 0 AND short_term_gen_hospitals = 0 AS beds_without_hospital
    FROM fact_primary_care
) UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (release_year))))
GROUP BY ALL
