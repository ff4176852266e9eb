-- uses: line_measures
WITH keyed AS (
    SELECT *, {'label': release_year, 'county': fips_st_cnty} AS row_key FROM line_measures
)
SELECT k.row_key.county AS fips_st_cnty,
       hp.places['st_name'] AS st_name,
       hp.places['st_name_abbrev'] AS st_name_abbrev,
       hp.places['cnty_name'] AS cnty_name,
       hp.places['fips_st'] AS fips_st,
       hp.places['fips_cnty'] AS fips_cnty,
       hf.measures['community_health_centers'] AS community_health_centers,
       hf.measures['critical_access_hospitals'] AS critical_access_hospitals,
       hp.measures['dentists_private_practice'] AS dentists_private_practice,
       hf.measures['fqhcs'] AS fqhcs,
       hf.measures['hospital_beds'] AS hospital_beds,
       pop.measures['median_household_income'] AS median_household_income,
       hp.measures['nurse_practitioners'] AS nurse_practitioners,
       pop.measures['pct_below_poverty'] AS pct_below_poverty,
       pop.measures['pct_uninsured_under65'] AS pct_uninsured_under65,
       hp.measures['physician_assistants'] AS physician_assistants,
       pop.measures['population'] AS population,
       pop.measures['population_65plus'] AS population_65plus,
       hp.measures['primary_care_dos'] AS primary_care_dos,
       hp.measures['primary_care_mds'] AS primary_care_mds,
       hp.measures['psychiatrists'] AS psychiatrists,
       hf.measures['rural_health_clinics'] AS rural_health_clinics,
       hf.measures['short_term_gen_hospitals'] AS short_term_gen_hospitals,
       pop.measures['unemployment_rate'] AS unemployment_rate,
       k.row_key.label AS release_year
FROM (SELECT DISTINCT row_key FROM keyed) AS k
LEFT JOIN keyed AS hp ON hp.category = 'hp' AND hp.row_key IS NOT DISTINCT FROM k.row_key
LEFT JOIN keyed AS hf ON hf.category = 'hf' AND hf.row_key IS NOT DISTINCT FROM k.row_key
LEFT JOIN keyed AS pop ON pop.category = 'pop' AND pop.row_key IS NOT DISTINCT FROM k.row_key
