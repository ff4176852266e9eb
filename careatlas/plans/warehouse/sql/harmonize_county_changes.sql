-- uses: county_figures
WITH RECURSIVE shares AS (
    SELECT change_year, lpad(old_fips_code, 5, '0') AS old_code,
           lpad(new_fips_code, 5, '0') AS new_code, arg_max(population_share, change_id) AS part
    FROM county_changes
    WHERE length(old_fips_code) BETWEEN 1 AND 5 AND length(new_fips_code) BETWEEN 1 AND 5
      AND change_year IS NOT NULL AND population_share > 0 AND population_share <= 1
    GROUP BY ALL
), moves AS (
    SELECT *, part / sum(part) OVER (PARTITION BY change_year, old_code) AS fraction FROM shares
), paths AS (
    SELECT county_fips_code, release_year, left(release_year, 4)::INT AS reached,
           county_fips_code AS code, 1::DOUBLE AS w
    FROM county_figures
    UNION ALL
    SELECT county_fips_code, release_year, reached + 1, coalesce(new_code, code),
           w * coalesce(fraction, 1)
    FROM paths LEFT JOIN moves ON old_code = code AND change_year = reached + 1
    WHERE reached < (SELECT max(change_year) FROM moves)
), carried AS (
    SELECT code, release_year, count(DISTINCT county_fips_code) AS source_counties,
           sum(w * COLUMNS('_mds|_dos|nurse|assistants|dentists|psych|fqhcs|health|hospital|popul')),
           coalesce(
               weighted_avg(COLUMNS('pct_|income|unemployment'), nullif(w * population, 0)),
               weighted_avg(COLUMNS('pct_|income|unemployment'), w)
           )
    FROM paths JOIN county_figures USING (county_fips_code, release_year)
    WHERE reached >= (SELECT coalesce(max(change_year), 0) FROM moves)
    GROUP BY code, release_year
)
SELECT code AS county_fips_code, * EXCLUDE (code),
       coalesce(primary_care_mds, 0) + coalesce(primary_care_dos, 0)
           + coalesce(nurse_practitioners, 0) + coalesce(physician_assistants, 0) AS providers,
       CASE WHEN population > 0 THEN 10000 * providers / population END AS providers_per_10k
FROM carried
