-- uses: county_panel
SELECT release_year, state_fips_code, count(*) AS counties, sum(providers) AS providers,
       sum(primary_care_mds) / nullif(sum(providers), 0) AS md_share,
       sum(primary_care_dos) / nullif(sum(providers), 0) AS do_share,
       sum(nurse_practitioners) / nullif(sum(providers), 0) AS np_share,
       sum(physician_assistants) / nullif(sum(providers), 0) AS pa_share,
       count(*) FILTER (no_physician) AS no_physician_counties,
       coalesce(sum(population) FILTER (no_physician), 0) AS no_physician_population
FROM (
    SELECT *, providers > 0 AND primary_care_mds + primary_care_dos = 0 AS no_physician
    FROM county_panel
    WHERE primary_care_mds + primary_care_dos + nurse_practitioners + physician_assistants IS NOT NULL
)
GROUP BY release_year, state_fips_code
