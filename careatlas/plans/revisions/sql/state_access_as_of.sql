-- uses: panel_values, valid_revisions, county_dimension
WITH dated AS (
    SELECT *, unnest(['2025-04-01', '2025-07-01', '2025-10-01', '2026-01-01']::DATE[]) AS known_before
    FROM (SELECT county_fips_code, release_year, measure_name, figure AS new_value FROM panel_values
          UNION ALL BY NAME FROM valid_revisions)
), known AS (
    FROM dated
    WHERE received_at IS NULL OR epoch_us(received_at) < epoch_us(known_before)
    QUALIFY row_number() OVER (PARTITION BY known_before, county_fips_code, release_year, measure_name
                               ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
), county_rows AS (
    SELECT known_before, county_fips_code, release_year,
           max(new_value) FILTER (measure_name = 'population') AS residents,
           coalesce(sum(new_value) FILTER (measure_name IN ('primary_care_mds', 'primary_care_dos',
               'nurse_practitioners', 'physician_assistants')), 0) AS supply
    FROM known GROUP BY ALL
)
SELECT known_before, release_year, state_fips_code, count(*) AS counties,
       sum(residents) AS population, sum(supply) AS providers,
       10000 * sum(supply) / sum(residents) AS providers_per_10k
FROM county_rows LEFT JOIN county_dimension USING (county_fips_code)
WHERE residents > 0
GROUP BY ALL
