-- The raw rows without their place columns, the measures in their standard order.
-- uses: raw_rows
SELECT fips_st_cnty,
       primary_care_mds, primary_care_dos, nurse_practitioners, physician_assistants,
       dentists_private_practice, psychiatrists, fqhcs, community_health_centers,
       short_term_gen_hospitals, hospital_beds, critical_access_hospitals, rural_health_clinics,
       population, population_65plus, pct_below_poverty, pct_uninsured_under65,
       median_household_income, unemployment_rate, release_year
FROM raw_rows
