-- uses: county_panel
SELECT county_fips_code, release_year, discipline, state_fips_code, population, supply,
       population - supply * target AS unserved_residents,
       ceil(unserved_residents / target)::BIGINT AS clinicians_needed
FROM (
    SELECT *, unnest(['primary_care', 'dental', 'mental_health']) AS discipline,
           unnest([providers, dentists_private_practice, psychiatrists]) AS supply,
           unnest([1000, 5000, 30000]) AS target
    FROM county_panel WHERE population > 0
)
WHERE unserved_residents > 0
