-- A value is wrapped in a list so that a withdrawal differs from no revision at all.
-- uses: valid_revisions, county_figures
WITH applied AS (
    FROM valid_revisions
    QUALIFY (revised_at, revision_id) = max((revised_at, revision_id)) OVER (
        PARTITION BY county_fips_code, release_year, measure_name ORDER BY received_at, revision_id)
), revised AS (
    SELECT revision_id, county_fips_code, release_year, received_at,
           last_value(if(measure_name = 'primary_care_mds', [new_value], NULL) IGNORE NULLS)
               OVER so_far AS mds,
           last_value(if(measure_name = 'primary_care_dos', [new_value], NULL) IGNORE NULLS)
               OVER so_far AS dos,
           last_value(if(measure_name = 'nurse_practitioners', [new_value], NULL) IGNORE NULLS)
               OVER so_far AS nurses,
           last_value(if(measure_name = 'physician_assistants', [new_value], NULL) IGNORE NULLS)
               OVER so_far AS assistants,
           last_value(if(measure_name = 'population', [new_value], NULL) IGNORE NULLS)
               OVER so_far AS people
    FROM applied
    WINDOW so_far AS (PARTITION BY county_fips_code, release_year ORDER BY received_at, revision_id)
), states AS (
    SELECT revision_id, county_fips_code, release_year, received_at,
           list_sum([0] || coalesce(mds, [primary_care_mds]) || coalesce(dos, [primary_care_dos])
                    || coalesce(nurses, [nurse_practitioners])
                    || coalesce(assistants, [physician_assistants])) AS supply,
           coalesce(people, [population])[1] AS residents,
           coalesce(residents > 1000 * supply, false) AS is_short,
           coalesce(population > 1000 * providers, false) AS was_short
    FROM revised JOIN county_figures USING (county_fips_code, release_year)
)
SELECT revision_id, county_fips_code, release_year, received_at,
       if(is_short, 'entered', 'left') AS alert, supply AS providers, residents AS population
FROM states
QUALIFY is_short <> lag(is_short, 1, was_short) OVER (
    PARTITION BY county_fips_code, release_year ORDER BY received_at, revision_id)
