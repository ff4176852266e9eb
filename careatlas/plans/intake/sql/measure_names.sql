-- The 18 measures with their categories and the base names of their columns.
SELECT * FROM (VALUES
    ('hp', 'primary_care_mds', 'md_nf_prim_care_pc_excl_rsdnt'),
    ('hp', 'primary_care_dos', 'do_nf_prim_care_pc_excl_rsdnt'),
    ('hp', 'nurse_practitioners', 'np_npi'),
    ('hp', 'physician_assistants', 'pa_npi'),
    ('hp', 'dentists_private_practice', 'dent_nf_prvprac'),
    ('hp', 'psychiatrists', 'md_nf_psych_all_pc'),
    ('hf', 'fqhcs', 'fedly_qualfd_hlth_ctr'),
    ('hf', 'community_health_centers', 'comn_hlth_ctr_grants_only'),
    ('hf', 'short_term_gen_hospitals', 'stgh'),
    ('hf', 'hospital_beds', 'stgh_hosp_beds'),
    ('hf', 'critical_access_hospitals', 'critcl_access_hosp'),
    ('hf', 'rural_health_clinics', 'rural_hlth_clincs'),
    ('pop', 'population', 'popn_est'),
    ('pop', 'population_65plus', 'popn_est_ge65'),
    ('pop', 'pct_below_poverty', 'pers_lt_fpl_pct'),
    ('pop', 'pct_uninsured_under65', 'pers_noins_lt65_pct'),
    ('pop', 'median_household_income', 'medn_hhi_saipe'),
    ('pop', 'unemployment_rate', 'unemply_rate_ge16')
) AS m (category, measure_name, base_name)
