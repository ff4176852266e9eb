-- uses: county_panel
SELECT county_fips_code, release_year, measure_name,
       lag(release_year) OVER series AS previous_release,
       lag(count_after) OVER series AS count_before, count_after, count_after = 0 AS lost_last,
       state_fips_code, population
FROM county_panel UNPIVOT (count_after FOR measure_name IN (
    fqhcs, community_health_centers, rural_health_clinics, critical_access_hospitals,
    short_term_gen_hospitals, hospital_beds))
WINDOW series AS (PARTITION BY county_fips_code, measure_name ORDER BY release_year)
QUALIFY count_after < count_before
